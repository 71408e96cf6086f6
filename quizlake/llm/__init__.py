"""Preparing text for language-model training: scoring, filtering, deduplicating, encoding and packing documents.

Every operator takes and returns DataFrames.  Each module also has one job,
``(spark, folder) -> DataFrame``, that applies its operator to the stored
``documents`` (or ``conversations``) table of a folder.
"""
