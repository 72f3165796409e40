"""Operators for preparing large text corpora: scoring, deduplication, search, extraction and packing."""
