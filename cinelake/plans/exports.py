"""Graph export jobs: write the raw graph tables as CSV and read exports back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.sources import kg_csv
from cinelake.sources.lake import commit, new_location
from cinelake.sources.tables import read_table


def export_table(spark: SparkSession, source_dir: str, table: str, root: str | None = None) -> str:
    """Export a raw graph table ('kg_nodes' or 'kg_edges') as CSV to a new folder; returns it."""
    location = new_location(spark, f"export_{table}", root)
    rows = read_table(spark, source_dir, table)
    if table == "kg_nodes":
        kg_csv.export_kg_nodes(rows, location)
    else:
        kg_csv.export_kg_edges(rows, location)
    commit(spark, f"export_{table}", location, root)
    return location


def export_nodes_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Export kg_nodes as CSV; returns the records as a CSV reader gives them back."""
    return kg_csv.read_kg_nodes_csv(spark, export_table(spark, source_dir, "kg_nodes", root))


def export_edges_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Export kg_edges as CSV; returns the records as a CSV reader gives them back."""
    return kg_csv.read_kg_edges_csv(spark, export_table(spark, source_dir, "kg_edges", root))


def read_nodes_csv_query(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Read node CSV files; without a path, the files exported from this folder's kg_nodes."""
    return kg_csv.read_kg_nodes_csv(spark, path or export_table(spark, source_dir, "kg_nodes", None))


def read_edges_csv_query(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Read edge CSV files; without a path, the files exported from this folder's kg_edges."""
    return kg_csv.read_kg_edges_csv(spark, path or export_table(spark, source_dir, "kg_edges", None))
