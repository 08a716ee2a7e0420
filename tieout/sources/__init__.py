"""Data sources and sinks: table definitions, landing files and published tables."""
