"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and, where a report is useful,
a function of ``(spark, root)`` that applies it to the tables of a folder.
"""
