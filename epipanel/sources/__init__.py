"""Data sources and sinks: source tables, downloaded files and the warehouse."""
