"""Data sources and sinks: raw feeds, CSV files, stored tables and relational databases."""
