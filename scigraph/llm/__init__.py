"""Preparing text corpora for language-model training.

Each module holds one operation over whole tables of documents (or vectors):
duplicate and contamination removal, personal data, licences, toxicity, token
counts, tokenisation, sharding and exact vector search.  Nothing else in the
library depends on this package.
"""
