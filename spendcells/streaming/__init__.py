"""Structured Streaming jobs that incrementally update the tables as new data arrives."""
