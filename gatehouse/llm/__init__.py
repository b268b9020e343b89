"""Preparation of training text: deduplication, filtering, mixing and encoding of documents."""
