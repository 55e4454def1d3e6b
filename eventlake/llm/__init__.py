"""Corpus preparation for language-model training: filters, classifiers, search, mixing and sharding."""
