"""Data sources and sinks: datasets, topics, the raw archive, stored tables and databases."""
