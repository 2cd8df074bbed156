"""Batch jobs that write to stored tables and topics."""
