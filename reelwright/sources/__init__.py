"""Data sources and sinks: files, the warehouse and relational databases."""
