"""Operators that prepare text corpora for language-model training: filtering,
deduplication, pseudonyms, sharding, mixing and packing of documents."""
