"""Exactly-once loading of staged CSV files into the typed warehouse table, and audits of the loaded data."""
