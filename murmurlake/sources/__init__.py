"""Data sources and sinks: folders, tables, topics and the Gold store."""
