"""Operators that turn a text corpus into training data: de-duplication of
passages, lines, documents and embeddings, quality scoring, personal-data
replacement, URL rules, tokenisation and sequence packing."""
