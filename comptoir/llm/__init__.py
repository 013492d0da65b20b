"""Preparation of language-model training data: duplicates, archives, token codecs, filters, packing, shards.

Every module holds one operator that takes and returns DataFrames;
:mod:`comptoir.llm.queries` applies them to the tables of a data folder.
"""
