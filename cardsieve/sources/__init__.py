"""Data sources and sinks: datasets, message formats, topics and stored tables."""
