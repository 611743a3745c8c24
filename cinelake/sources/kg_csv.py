"""Graph exports as CSV in the dialect the graph viewer reads, and reading them back.

Dialect: a header line; a field is quoted only when it holds a comma, double
quote, CR or LF, with inner quotes doubled; no white space trimmed or added;
nulls and empty text are empty fields. Doubles are written as their shortest
round-trip text with a fractional digit ('1.0', '0.25', '1.0E-4').

Exports are written by every task in parallel, one part file per partition.
Reading uses multi-line parsing (quoted fields may hold line breaks), which
reads each file as one task; parallelism comes from the number of part files.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NODE_COLUMNS = ["node_id", "label", "type", "size_score", "year", "vote_average"]
EDGE_COLUMNS = ["source", "target", "rel", "weight", "desc"]

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_kg_nodes(nodes: DataFrame, path: str) -> None:
    """Write the raw node table as CSV in `seq` order; a null size score is written as 0.0.

    Part files are numbered in that order, as the first node of an id decides when the graph is built.
    """
    nodes.orderBy("seq").select(
        "node_id",
        "label",
        F.col("node_type").alias("type"),
        F.coalesce(F.col("size_score"), F.lit(0.0)).cast("string").alias("size_score"),
        "year",
        "vote_average",
    ).write.options(**_WRITE_OPTIONS).mode("errorifexists").csv(path)


def export_kg_edges(edges: DataFrame, path: str) -> None:
    """Write the raw edge table as CSV; a null weight is written as 1.0, edge_desc as desc."""
    edges.select(
        "source",
        "target",
        "rel",
        F.coalesce(F.col("weight"), F.lit(1.0)).cast("string").alias("weight"),
        F.col("edge_desc").alias("desc"),
    ).write.options(**_WRITE_OPTIONS).mode("errorifexists").csv(path)


def _read_by_header(spark: SparkSession, path: str) -> list[DataFrame]:
    """CSV records as text, one table per distinct header among the files.

    Spark names all columns after one file's header, which would swap values
    where another file orders its columns differently. So one pass over the files
    finds each one's first line that is not empty, and files with equal headers
    are read together. A leading byte-order mark is no part of a header.
    """
    header = F.regexp_replace("value", "^\ufeff", "")
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        header.alias("header"), F.monotonically_increasing_id().alias("place"),
    )
    first = (
        lines.filter("block = 0 AND header != ''").groupBy("file")
        .agg(F.min_by("header", "place").alias("header"))
        .groupBy("header").agg(F.array_sort(F.collect_list("file")).alias("files"))
    )
    groups = sorted(row["files"] for row in first.collect())
    return [spark.read.options(**_READ_OPTIONS).csv([_unescaped(file) for file in group]) for group in groups]


def _unescaped(uri: str) -> str:
    """A file's path as readers take it, from the form with escapes that its metadata has."""
    return unquote(uri)


def _text_or_empty(df: DataFrame, name: str) -> Column:
    return F.coalesce(F.col(f"`{name}`"), F.lit("")) if name in df.columns else F.lit("")


def read_kg_nodes_csv(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """Node records as text; an empty or missing field is the empty string.

    With `with_position`, `seq` orders records by file name and place in the file.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("record"))
    extra = [place.alias("seq")] if with_position else []
    parts = [
        raw.select(*[_text_or_empty(raw, c).alias(c) for c in NODE_COLUMNS], *extra)
        for raw in _read_by_header(spark, path)
    ]
    if parts:
        return reduce(DataFrame.unionByName, parts)
    seq = ", seq struct<file: string, record: bigint>" if with_position else ""
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in NODE_COLUMNS) + seq)


def read_kg_edges_csv(spark: SparkSession, path: str) -> DataFrame:
    """Edge records as text; desc comes from a 'desc' column, else from 'edge_desc'."""
    parts = []
    for raw in _read_by_header(spark, path):
        desc = _text_or_empty(raw, "desc" if "desc" in raw.columns else "edge_desc")
        parts.append(raw.select(*[_text_or_empty(raw, c).alias(c) for c in EDGE_COLUMNS[:-1]], desc.alias("desc")))
    if parts:
        return reduce(DataFrame.unionByName, parts)
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in EDGE_COLUMNS))


def read_kg_csv(spark: SparkSession, nodes_path: str, edges_path: str) -> tuple[DataFrame, DataFrame]:
    """Both graph exports read back as text: (nodes with their position as `seq`, edges)."""
    return read_kg_nodes_csv(spark, nodes_path, with_position=True), read_kg_edges_csv(spark, edges_path)
