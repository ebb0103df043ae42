"""Prepare text corpora for training language models: filter, deduplicate, mix, format, encode and archive."""
