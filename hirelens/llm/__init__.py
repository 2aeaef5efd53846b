"""Operators for preparing text corpora that train language models.

Each module holds one operator with its own general interface, and the thin
jobs ``(spark, tables_dir) -> DataFrame`` that apply it to stored tables.
Nothing outside this package imports it.
"""
