"""Text corpus preprocessing for language model training.

Operators take DataFrames, read only the columns listed in their docstrings and ignore all others.
``queries`` applies each operator to the tables in a corpus folder. Nothing else in the library
depends on this package.
"""
