"""Typed scans of the source tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.sources.schemas import TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    Giving the schema skips footer inference, and a mismatching file fails at
    the scan. Filters and projections applied later still reach the Parquet
    reader as pushed filters and a pruned read schema.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, name) for name in names]
