"""Preparing text corpora for language-model training: cleaning, deduplication, search and packing."""
