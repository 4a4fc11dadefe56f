"""Data sources and sinks: CSV files, topics, lake tables and the catalog."""
