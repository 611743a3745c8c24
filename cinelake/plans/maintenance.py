"""Maintenance jobs: apply change batches and write each next snapshot to a new location."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import changes as ch
from cinelake.operators import erasure
from cinelake.plans.outputs import publish_tables
from cinelake.sources.tables import read_table, read_tables

_TABLES = {"film": "film_catalog", "review": "film_reviews", "account": "accounts"}
_SPECS = {"film": ch.FILM, "review": ch.REVIEW, "account": ch.ACCOUNT}


def _inputs(spark: SparkSession, source_dir: str, entity: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, _TABLES[entity]), read_table(spark, source_dir, "change_log")


def _append(entity: str, spec: ch.Entity, job: str):
    def run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
        table, changes = _inputs(spark, source_dir, entity)
        snapshot = ch.append_rows(spec, table, changes)
        return publish_tables(spark, job, {"snapshot": snapshot}, root)["snapshot"]

    run.__doc__ = f"Add the batch's {entity} inserts with generated ids; write the next snapshot."
    return run


def _update(entity: str, job: str):
    def run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
        table, changes = _inputs(spark, source_dir, entity)
        snapshot = ch.update_rows(_SPECS[entity], table, changes)
        return publish_tables(spark, job, {"snapshot": snapshot}, root)["snapshot"]

    run.__doc__ = f"Apply the batch's {entity} updates (last one per id wins); write the next snapshot."
    return run


def _delete(entity: str, job: str):
    def run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
        table, changes = _inputs(spark, source_dir, entity)
        kept, existed = ch.delete_rows(_SPECS[entity], table, changes)
        written = publish_tables(spark, job, {"snapshot": kept, "deleted_ids": existed}, root)
        return written["snapshot"]

    run.__doc__ = f"Remove the batch's deleted {entity} ids; write the snapshot and the ids that existed."
    return run


append_films_job = _append("film", ch.FILM, "append_films")
update_films_job = _update("film", "update_films")
delete_films_job = _delete("film", "delete_films")
append_reviews_job = _append("review", ch.REVIEW, "append_reviews")
update_reviews_job = _update("review", "update_reviews")
delete_reviews_job = _delete("review", "delete_reviews")
append_accounts_job = _append("account", ch.ACCOUNT_RAW, "append_accounts")
update_accounts_job = _update("account", "update_accounts")
delete_accounts_job = _delete("account", "delete_accounts")


def register_accounts_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Apply registrations: refuse taken names, fill defaults, assign ids; write snapshot and refusals."""
    accounts, changes = _inputs(spark, source_dir, "account")
    snapshot, rejected = ch.register_accounts(accounts, changes)
    written = publish_tables(spark, "register_accounts", {"snapshot": snapshot, "rejected": rejected}, root)
    return written["snapshot"]


def apply_change_log_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replay the whole batch on the three tables; write three snapshots, refusals and a summary.

    Beside the snapshots the run writes `applied_changes`, one row per change
    that took effect (or was refused), so the summary is counted from that
    written table instead of replaying the batch a second time.

    Every output is computed from the inputs alone, so a rerun over the same
    inputs writes the same snapshots and never applies a change twice.
    """
    changes = read_table(spark, source_dir, "change_log")
    tables, summaries = {}, []
    rejected = None
    for entity in ("film", "review", "account"):
        applied = ch.apply_changes(_SPECS[entity], read_table(spark, source_dir, _TABLES[entity]), changes)
        tables[_TABLES[entity]] = applied.table
        if entity == "account":
            rejected = applied.rejected
        summaries.append((entity, applied))
    tables["rejected_accounts"] = rejected
    kinds = ("inserted", "updated", "deleted", "rejected")
    events = None
    for entity, applied in summaries:
        for kind in kinds:
            part = getattr(applied, kind).select(
                F.lit(entity).alias("entity"), F.lit(kind).alias("kind"), "change_seq"
            )
            events = part if events is None else events.unionByName(part)
    tables["applied_changes"] = events
    written = publish_tables(spark, "apply_change_log", tables, root)
    counted_parts = written["applied_changes"].select("entity", "kind")
    for entity, _ in summaries:
        part = written[_TABLES[entity]].select(F.lit(entity).alias("entity"), F.lit("rows_after").alias("kind"))
        counted_parts = counted_parts.unionByName(part)
    counted = {
        (r.entity, r.kind): r["n"]
        for r in counted_parts.groupBy("entity", "kind").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    rows = [
        (entity, *[counted.get((entity, k), 0) for k in (*kinds, "rows_after")])
        for entity, _ in summaries
    ]
    return spark.createDataFrame(
        rows,
        "entity string, inserted bigint, updated bigint, deleted bigint, rejected bigint,"
        " rows_after bigint",
    )


def erase_accounts_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Remove the batch's deleted members from accounts, reviews and both graph tables.

    One run holds the four new snapshots and `losses`, the rows that each
    table lost per erased id. Returns rows removed and left per table.
    """
    ends = {"accounts": None, "film_reviews": None, "kg_nodes": ["node_id"], "kg_edges": ["source", "target"]}
    tables = dict(zip(ends, read_tables(spark, source_dir, *ends)))
    members = erasure.deleted_members(read_table(spark, source_dir, "change_log"))
    outputs = {
        name: erasure.erase_by_id(table, members) if ends[name] is None
        else erasure.erase_by_graph_id(table, members, ends[name])
        for name, table in tables.items()
    }
    losses = [erasure.losses_by_id(name, table, members, ends[name]) for name, table in tables.items()]
    written = publish_tables(
        spark, "erase_accounts", {**outputs, "losses": reduce(DataFrame.unionByName, losses)}, root
    )
    counts = []
    for name, table in tables.items():
        after = written[name].count()
        counts.append((name, table.count() - after, after))
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_after bigint")
