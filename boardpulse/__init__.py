"""Defect analytics for circuit board production, built on PySpark."""

__version__ = "0.2.0"
