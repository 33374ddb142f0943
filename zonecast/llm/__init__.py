"""Corpus preparation for language-model training: cleaning, matching, scoring and packing of documents."""
