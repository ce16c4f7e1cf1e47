"""Data sources and sinks: tables, CSV directories, topics and relational databases."""
