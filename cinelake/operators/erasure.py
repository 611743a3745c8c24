"""Erasing community members from every table that names them.

Account deletes remove the account row only. Here the member's reviews, graph
nodes and graph edges go too. In the graph a member is 'user_<id>' or
'user-<id>' in any letter case; bare numbers are films, people or companies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import trim_unicode_space
from cinelake.operators.changes import change_batch


def deleted_members(changes: DataFrame) -> DataFrame:
    """Distinct account ids that the batch deletes, as numbers and as graph text."""
    ids = change_batch(changes, "account", "delete").select(F.col("target_id").alias("erased_id"))
    return ids.filter(F.col("erased_id").isNotNull()).distinct().withColumn(
        "member", F.col("erased_id").cast("string")
    )


def _member(graph_id: Column) -> Column:
    """The account id that a graph id names, as text; null for any other node."""
    text = trim_unicode_space(graph_id)
    return F.when(text.rlike("^(?i:user)[_-]-?[0-9]+$"), F.substring(text, 6, 1 << 30))


def erase_by_id(table: DataFrame, members: DataFrame) -> DataFrame:
    """Rows whose account_id is not erased."""
    return table.join(members, table["account_id"] == members["erased_id"], "left_anti")


def erase_by_graph_id(table: DataFrame, members: DataFrame, ends: list[str]) -> DataFrame:
    """Rows none of whose `ends` names an erased member.

    Most graph rows name no member at all. They pass without a join, as their
    missing keys would otherwise all meet in one task.
    """
    kept = table
    for end in ends:
        named = kept.filter(_member(F.col(end)).isNotNull())
        others = kept.filter(_member(F.col(end)).isNull())
        kept = others.unionByName(named.join(members, _member(named[end]) == members["member"], "left_anti"))
    return kept


def losses_by_id(table_name: str, table: DataFrame, members: DataFrame, ends: list[str] | None = None) -> DataFrame:
    """Per erased id, how many rows the table loses; an edge between two erased members counts for both."""
    if ends is None:
        named = table.select(F.col("account_id").cast("string").alias("member"))
    else:
        named = table.select(F.explode(F.array_distinct(F.array(*[_member(F.col(e)) for e in ends]))).alias("member"))
    counts = named.filter(F.col("member").isNotNull()).groupBy("member").agg(F.count(F.lit(1)).alias("rows_removed"))
    return members.join(counts, "member", "left").select(
        "erased_id", F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows_removed"), F.lit(0)).alias("rows_removed"),
    )
