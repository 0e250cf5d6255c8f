"""Preparation of text corpora for training language models: filtering, licence
scans, deduplication, vector search, mixing and tokenisation."""
