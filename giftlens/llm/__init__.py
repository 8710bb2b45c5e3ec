"""Preparation of training text: cleaning, deduplication, packing, encoding and search over web-scale corpora."""
