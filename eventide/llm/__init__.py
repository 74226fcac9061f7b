"""Operators for preparing text corpora: tokenization, classification,
deduplication, decontamination, language-model scoring and formatting.

Each module holds one operator, a function from DataFrames to a DataFrame, and
the job that applies it to the tables of a folder.
"""
