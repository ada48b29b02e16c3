"""Preparing text corpora for language-model training: scoring, filtering,
de-duplication, decontamination, mixing and sharding of document tables."""
