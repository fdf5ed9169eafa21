"""Preparation of text corpora for language-model training: quality rules,
language identification, deduplication, decontamination, URL rules, sharding
and tokenising. Every operator takes and returns DataFrames."""
