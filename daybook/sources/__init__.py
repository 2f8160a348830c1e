"""Data sources and sinks: input directories, stored tables, the archive and databases."""
