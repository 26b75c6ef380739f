"""Preparing text corpora for language models: cleaning, deduplication, mixing, formatting, tokens."""
