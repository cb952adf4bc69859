"""Corpus preparation for language-model training: filter, deduplicate, mix, score and pack documents."""
