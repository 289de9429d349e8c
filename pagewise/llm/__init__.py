"""Preparing text corpora for language-model training: cleaning, filtering, deduplication, ordering.

Every operator is a function over DataFrames with its own parameters; ``queries`` applies each one
to the tables of a data folder.
"""
