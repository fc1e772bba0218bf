"""Preparation of text corpora for language-model training: search, cleaning, dedup, mixing, packing."""
