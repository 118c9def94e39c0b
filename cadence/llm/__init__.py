"""Preparing text corpora for language-model training: sharding, archives, cleaning, deduplication and tokens."""
