"""Data sources and sinks: topics, tables and CSV files."""
