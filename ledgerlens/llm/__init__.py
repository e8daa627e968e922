"""Preparing text for language-model training: cleaning, deduplicating, mixing, packing."""
