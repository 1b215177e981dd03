"""Operators for preparing text corpora for language-model training.

Every module holds one operator and the query that applies it to a stored
table.  Operators take DataFrames; queries take ``(spark, base)``, where
``base`` is the folder with ``documents.parquet`` and ``pages.parquet``.
"""
