"""Preparation of text corpora for language models: filters, deduplication, packing, storage."""
