"""The batch pipeline from raw files to a validated export, and its incremental updates."""
