"""Data sources and sinks: dump files, table folders and the warehouse."""
