"""Operators for preparing language-model training text: scoring, deduplication, search, mixing and packing."""
