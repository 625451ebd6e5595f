"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and
one job of (spark, tables_dir) that applies it to a whole table.
"""
