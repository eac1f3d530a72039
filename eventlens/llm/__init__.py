"""Preparation of text corpora for language-model training: filtering,
deduplication, extraction, decontamination, sanitisation and mixing."""
