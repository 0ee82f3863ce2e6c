"""Operators for preparing text corpora: duplicates, language, toxicity,
quality, contamination, source mixing and vector search."""
