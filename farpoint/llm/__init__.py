"""Operators for preparing language-model training data from a table of documents.

Each module holds one operator over a DataFrame and one query that applies it to
``<root>/documents.parquet``. Nothing outside this package imports it.
"""
