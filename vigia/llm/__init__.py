"""Preparation of training text: scoring, filtering, deduplication, tokenization."""
