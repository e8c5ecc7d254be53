"""Preparation of text corpora for language-model training: tokenising, packing,
sharding, near-duplicate detection, quality and safety filters."""
