"""Preparing text for language-model training: deduplication, quality, mixing, tokens."""
