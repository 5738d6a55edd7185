"""Data sources and sinks: input tables, CSV files, versioned tables and scratch storage."""
