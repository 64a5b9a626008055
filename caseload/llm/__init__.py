"""Corpus preparation for language model training: cleaning, scoring, tokenization and search.

Nothing else in caseload depends on this package.
"""
