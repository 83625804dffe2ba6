"""LLM training data preparation: text extraction, filtering, deduplication, packing and sharding.

Nothing else in the library depends on this package.
"""
