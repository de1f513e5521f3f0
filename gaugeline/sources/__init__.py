"""Data sources and sinks: tables, topics, stores and the archive."""
