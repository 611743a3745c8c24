"""Warehouse tables reached through the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def register_parquet_table(spark: SparkSession, name: str, path: str) -> None:
    """Expose Parquet files under a catalog name for this session.

    Where a shared metastore holds the table already, skip this and read it by name.
    """
    spark.read.parquet(path).createOrReplaceTempView(name)


def read_warehouse_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Scan a catalog table and cast it to the declared schema, column by column."""
    table = spark.table(name)
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
