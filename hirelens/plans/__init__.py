"""Whole jobs over a folder of landed tables.

Every job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds
``raw_postings``, ``result_pages``, ``search_runs`` and ``skill_terms`` as
Parquet, and returns a DataFrame.  Jobs that publish tables write them under
``out_dir`` (a fresh folder in the session's shared checkpoint folder when not
given) and return what they wrote, read back from storage.
"""
