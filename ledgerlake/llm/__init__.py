"""Operators for preparing language-model training data: extraction, filtering, deduplication and packing."""
