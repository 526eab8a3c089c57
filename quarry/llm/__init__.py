"""Operators for preparing text corpora: counting, filtering, deduplication, mixing and packing."""
