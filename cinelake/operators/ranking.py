"""Top-k, paging and per-group paging with a 1-based rank column.

Global lists use `orderBy().offset().limit()`, which Spark plans as a
`TakeOrderedAndProject`: every task keeps only its best rows, so no single task
ever sorts the whole table. The rank is numbered afterwards over that short
result. A page far down the list would make every task keep all rows before it, so
beyond KEPT_ROWS the table is put in order range by range instead, and only the
ranges that hold the page are numbered. Per-group pages use `row_number` over a window partitioned by the
group; a `rank <= n` filter lets Spark cut each group early (`WindowGroupLimit`).
Callers pass orders that end in a unique key, so ranks are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.sources.lake import materialize

KEPT_ROWS = 10_000  # rows that a task may keep to find the top of a list


def top_ranked(
    df: DataFrame,
    order: Sequence[Column],
    limit: int | None,
    offset: int = 0,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows `offset + 1 .. offset + limit` of `df` in `order`, with their rank."""
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    picked = df.orderBy(*order)
    if offset:
        picked = picked.offset(offset)
    if limit is not None:
        picked = picked.limit(limit)
    numbered = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return picked.withColumn(rank_col, numbered.cast("int"))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Rank every row of a table that is known to be small (one row per genre, bucket, year)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def page_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    page: int,
    page_size: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Per group, the rows ranked `(page-1)*page_size + 1 .. page*page_size`."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    lo, hi = (page - 1) * page_size + 1, page * page_size
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter((F.col(rank_col) >= lo) & (F.col(rank_col) <= hi))


def _in_ranges(df: DataFrame, order: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """The rows with their range `_part`, and per range its size `_n` and the rows before it, `_offset`.

    Rows are written once, so the ranges' boundaries are fixed. The second table has one row per task.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    return ranged, counts.withColumn("_offset", before)


def _numbered(ranged: DataFrame, offsets: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + local).cast("bigint"))
        .drop("_part", "_n", "_offset")
    )


def sequence_numbers(df: DataFrame, order_col: str, rank_col: str) -> DataFrame:
    """Number rows 1, 2, ... by a unique order column without a single-partition window."""
    return _numbered(*_in_ranges(df, [F.col(order_col)]), [F.col(order_col)], rank_col)


def page_ranked(df: DataFrame, order: Sequence[Column], page: int, page_size: int, rank_col: str = "rank") -> DataFrame:
    """One page of a list in `order`, with ranks counted from the first page."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    before, last = (page - 1) * page_size, page * page_size
    if last <= KEPT_ROWS:
        return top_ranked(df, order, page_size, before, rank_col)
    ranged, offsets = _in_ranges(df, order)
    holding = offsets.filter((F.col("_offset") < last) & (F.col("_offset") + F.col("_n") > before))
    numbered = _numbered(ranged, holding, order, rank_col)
    return numbered.filter((F.col(rank_col) > before) & (F.col(rank_col) <= last)).withColumn(rank_col, F.col(rank_col).cast("int"))
