"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames and the query that applies it to the
tables of a data folder. Nothing outside this package imports it.
"""
