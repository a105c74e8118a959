"""Operators for preparing language-model training data: counting, filtering, deduplicating, mixing, encoding."""
