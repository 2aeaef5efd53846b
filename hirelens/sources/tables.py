"""Readers for the landed tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table (``raw_postings``, ``result_pages``,
    ``search_runs`` or ``skill_terms``) from ``tables_dir``.

    The declared schema is passed to the Parquet reader, so nested column
    pruning and filter pushdown reach the scan and nothing is inferred.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_postings")


def result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_pages")


def search_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_runs")


def skill_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "skill_terms")
