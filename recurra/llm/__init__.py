"""Operators for preparing large text corpora: extraction, deduplication, filtering, tokens, search."""
