"""LLM training data preparation: extraction, filtering, deduplication, search, mixing and packing.

Nothing else in the library depends on this package.
"""
