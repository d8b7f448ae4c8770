"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a function
``(spark, tables_folder) -> DataFrame`` that applies it to a whole table.
"""
