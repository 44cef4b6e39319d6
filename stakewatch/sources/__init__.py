"""I/O for input tables, the bet service, persisted tables and reports."""
