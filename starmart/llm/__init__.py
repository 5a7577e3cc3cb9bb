"""Preparation of language-model training data: extraction, cleaning, deduplication, packing."""
