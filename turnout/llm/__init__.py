"""Operators for building language-model training data: filtering, deduplication, tokenizing and writing."""
