"""Preparing text corpora for language-model training.

One module per job: near duplicates, lines repeated across sites, document
quality, personal data, source mixing, benchmark decontamination, token counts,
exact top-k vector search, sharding and token-id files.  ``queries`` applies
each job with production settings to the tables of a folder.
"""
