"""Batch table maintenance: apply a change log to the catalogue, reviews and accounts.

Row-by-row writes become set operations over a change batch that return the
next snapshot of a table:

* inserts get ids max(id) + k, k the insert's rank in change order, numbered
  without a single-partition window (`sequence_numbers`);
* the last update of an id wins and overwrites its columns on every row of the
  id (nulls overwrite);
* deletes are anti-joins, with a semi-join to report which ids existed.

`apply_changes` replays a mixed batch with one-by-one semantics without a
loop: each id gets a lifetime (from its creation to the first delete after
it), and only updates inside that lifetime count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from cinelake.operators.ranking import sequence_numbers
from cinelake.sources.lake import materialize

Values = Callable[[], dict[str, Column]]


@dataclass(frozen=True)
class Entity:
    """How one table takes changes: its key, columns, and the values inserts and updates set."""

    name: str
    key: str
    columns: tuple[str, ...]
    insert_values: Values
    update_values: Values


def _field(struct: str, name: str) -> Column:
    return F.col(f"{struct}.{name}")


FILM = Entity(
    "film",
    "film_id",
    ("film_id", "title", "original_language", "overview", "release_date", "budget", "revenue",
     "runtime", "vote_average", "vote_count", "popularity", "poster_path", "keywords"),
    lambda: {
        **{c: _field("film", c) for c in ("title", "original_language", "overview",
                                           "release_date", "budget", "revenue", "runtime",
                                           "vote_average", "poster_path")},
        "vote_count": F.lit(None).cast("bigint"),
        "popularity": F.lit(None).cast("double"),
        "keywords": F.lit(None).cast("string"),
    },
    lambda: {c: _field("film", c) for c in ("title", "original_language", "overview",
                                             "release_date", "budget", "revenue", "runtime",
                                             "vote_average", "poster_path")},
)

REVIEW = Entity(
    "review",
    "review_id",
    ("review_id", "account_id", "film_id", "rating", "content", "sentiment", "created_at",
     "updated_at"),
    lambda: {
        **{c: _field("review", c) for c in ("account_id", "film_id", "rating", "content",
                                             "sentiment")},
        "created_at": F.col("changed_at"),
        "updated_at": F.lit(None).cast("timestamp_ntz"),
    },
    lambda: {
        **{c: _field("review", c) for c in ("rating", "content", "sentiment")},
        "updated_at": F.col("changed_at"),
    },
)

_ACCOUNT_FIELDS = ("username", "nickname", "avatar", "email", "role", "status")

ACCOUNT_RAW = Entity(
    "account",
    "account_id",
    ("account_id", "username", "nickname", "avatar", "email", "role", "status", "created_at",
     "updated_at"),
    lambda: {
        **{c: _field("account", c) for c in _ACCOUNT_FIELDS},
        "created_at": F.col("changed_at"),
        "updated_at": F.col("changed_at"),
    },
    lambda: {
        **{c: _field("account", c) for c in ("nickname", "avatar", "email", "role", "status")},
        "updated_at": F.col("changed_at"),
    },
)

# Registration fills defaults: nickname = username, role USER, status 1.
ACCOUNT = Entity(
    ACCOUNT_RAW.name,
    ACCOUNT_RAW.key,
    ACCOUNT_RAW.columns,
    lambda: {
        **ACCOUNT_RAW.insert_values(),
        "nickname": F.coalesce(_field("account", "nickname"), _field("account", "username")),
        "role": F.coalesce(_field("account", "role"), F.lit("USER")),
        "status": F.coalesce(_field("account", "status"), F.lit(1)).cast("int"),
    },
    ACCOUNT_RAW.update_values,
)


def change_batch(changes: DataFrame, entity: str, op: str) -> DataFrame:
    return changes.filter((F.col("entity") == entity) & (F.col("op") == op))


def max_id(table: DataFrame, key: str) -> int:
    """The largest id of a table (0 when empty): one scalar from a map-side aggregate."""
    value = table.agg(F.max(key).alias("m")).first()["m"]
    return int(value or 0)


_TYPES = {
    "film_id": "bigint", "review_id": "bigint", "account_id": "bigint", "title": "string",
    "original_language": "string", "overview": "string", "release_date": "date",
    "budget": "bigint", "revenue": "bigint", "runtime": "double", "vote_average": "double",
    "vote_count": "bigint", "popularity": "double", "poster_path": "string",
    "keywords": "string", "rating": "double", "content": "string", "sentiment": "string",
    "created_at": "timestamp_ntz", "updated_at": "timestamp_ntz", "username": "string",
    "nickname": "string", "avatar": "string", "email": "string", "role": "string",
    "status": "int",
}


def _numbered_inserts(spec: Entity, table: DataFrame, inserts: DataFrame) -> DataFrame:
    """Inserts in change order with ids max(id) + k, as table rows plus their change_seq."""
    base = max_id(table, spec.key)
    numbered = sequence_numbers(inserts, "change_seq", "_k")
    values = {**spec.insert_values(), spec.key: F.lit(base) + F.col("_k")}
    return numbered.select(
        *[values[c].cast(_TYPES[c]).alias(c) for c in spec.columns], "change_seq"
    )


def append_rows(spec: Entity, table: DataFrame, changes: DataFrame) -> DataFrame:
    """Every table row plus one row per insert of the batch, with generated ids."""
    inserts = change_batch(changes, spec.name, "insert")
    new = _numbered_inserts(spec, table, inserts).drop("change_seq")
    return table.select(*spec.columns).unionByName(new)


def _latest_updates(spec: Entity, updates: DataFrame) -> DataFrame:
    """The update with the largest change_seq per target id, as (id, overwrite struct)."""
    values = spec.update_values()
    payload = F.struct(*[v.cast(_TYPES[c]).alias(c) for c, v in values.items()])
    return updates.groupBy(F.col("target_id").alias(spec.key)).agg(
        F.max_by(payload, F.col("change_seq")).alias("_set")
    )


def _overlay(spec: Entity, table: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite the updated columns on every row of each matched id; others pass."""
    changed = list(spec.update_values())
    joined = table.join(updates, spec.key, "left")
    matched = F.col("_set").isNotNull()
    return joined.select(*[
        F.when(matched, F.col(f"_set.{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
        for c in spec.columns
    ])


def update_rows(spec: Entity, table: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the batch's updates: the last update per id overwrites, unknown ids do nothing."""
    return _overlay(spec, table, _latest_updates(spec, change_batch(changes, spec.name, "update")))


def delete_rows(spec: Entity, table: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Table without the deleted ids, and the deleted ids that existed."""
    ids = change_batch(changes, spec.name, "delete").select(F.col("target_id").alias(spec.key)).distinct()
    kept = table.join(ids, spec.key, "left_anti")
    existed = ids.join(table.select(spec.key), spec.key, "left_semi")
    return kept, existed


# ------------------------------------------------------------- accounts

_NEVER = 2**63 - 1  # later than any change


def _registration_outcome(accounts: DataFrame, inserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Each account insert with accepted flag and reason, by one-by-one semantics.

    A name (ignoring case) is free while no account holds it. Stored holders
    come from the accounts that have a name of the batch. Holders that the
    batch itself registers matter too: an insert is refused while an earlier
    accepted one still exists.
    """
    named = inserts.withColumn("name", F.lower(_field("account", "username")))
    holders = accounts.select("account_id", F.lower("username").alias("name")).join(
        named.select("name"), "name", "left_semi"
    )
    gone = deletes.groupBy(F.col("target_id").alias("account_id")).agg(F.min("change_seq").alias("gone"))
    held_until = holders.join(gone, "account_id", "left").groupBy("name").agg(
        F.max(F.coalesce("gone", F.lit(_NEVER))).alias("held_until")
    )
    named = named.join(held_until, "name", "left")
    free = F.coalesce(F.col("change_seq") > F.col("held_until"), F.lit(True))
    named = named.withColumn("free", F.col("name").isNotNull() & free)
    # Inserts without a name are refused anyway, so each stands alone instead of all in one group.
    same_name = Window.partitionBy("name", F.when(F.col("name").isNull(), F.col("change_seq")))
    earlier = same_name.orderBy("change_seq").rowsBetween(Window.unboundedPreceding, -1)
    first_free = F.coalesce(F.count_if("free").over(earlier), F.lit(0)) == 0
    outcome = named.withColumn("accepted", F.col("free") & first_free)
    outcome = _with_reused_names(accounts, outcome, deletes, earlier)
    reason = (
        F.when(F.col("name").isNull(), "username missing")
        .when(F.col("accepted"), F.lit(None))
        .when(~F.col("free"), "username taken")
        .otherwise("username repeated in batch")
    )
    return outcome.withColumn("reason", reason).drop("name", "held_until", "free")


def _with_reused_names(accounts: DataFrame, outcome: DataFrame, deletes: DataFrame, earlier: WindowSpec) -> DataFrame:
    """Accept inserts of a name whose holder, registered by this batch, was deleted again before.

    Which id a delete meets depends on which inserts were accepted, so ids and
    acceptance are recomputed until nothing changes. A change depends only on
    earlier ones, hence every pass settles at least one more change, and the
    end is the one-by-one result. Batches that delete no id of their own need no pass.
    """
    last_id = max_id(accounts, "account_id")
    own = deletes.filter(F.col("target_id") > last_id).select("target_id", F.col("change_seq").alias("deleted_at"))
    if own.isEmpty():
        return outcome
    outcome = materialize(outcome)
    while True:
        ids = sequence_numbers(outcome.filter("accepted").select("change_seq"), "change_seq", "_k")
        ends = (
            ids.join(own, F.col("_k") + last_id == F.col("target_id"))
            .filter(F.col("deleted_at") > F.col("change_seq"))
            .groupBy("change_seq").agg(F.min("deleted_at").alias("_until"))
        )
        held = F.when(F.col("accepted"), F.coalesce("_until", F.lit(_NEVER)))
        taken = F.coalesce(F.max(held).over(earlier) > F.col("change_seq"), F.lit(False))
        revised = materialize(
            outcome.join(ends, "change_seq", "left").withColumn("_revised", F.col("free") & ~taken)
        )
        settled = revised.filter(F.col("_revised") != F.col("accepted")).isEmpty()
        outcome = revised.withColumn("accepted", F.col("_revised")).drop("_revised", "_until")
        if settled:
            return outcome


def _refusals(outcome: DataFrame) -> DataFrame:
    return outcome.filter(~F.col("accepted")).select(
        "change_seq", _field("account", "username").alias("username"), "reason"
    )


def register_accounts(accounts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next account snapshot after the batch's registrations, and the refused inserts.

    Refused: a null username, or one equal (ignoring case) to an existing
    account's or to an earlier accepted insert's.
    """
    inserts = change_batch(changes, "account", "insert")
    outcome = _registration_outcome(accounts, inserts, inserts.limit(0))
    accepted = outcome.filter("accepted").drop("accepted", "reason")
    new = _numbered_inserts(ACCOUNT, accounts, accepted).drop("change_seq")
    return accounts.select(*ACCOUNT.columns).unionByName(new), _refusals(outcome)


# ------------------------------------------------------ whole change log

@dataclass
class Applied:
    """A table after a mixed batch, with what the batch did to it."""

    table: DataFrame
    inserted: DataFrame
    updated: DataFrame
    deleted: DataFrame
    rejected: DataFrame


def apply_changes(spec: Entity, table: DataFrame, changes: DataFrame) -> Applied:
    """Replay inserts, updates and deletes of one entity in change_seq order.

    Each id lives from its creation (before the batch for stored rows, at its
    insert otherwise) until the first delete after that. An update counts only
    inside that lifetime, and the last counting update overwrites; a delete
    counts only when it ends a lifetime.
    """
    inserts = change_batch(changes, spec.name, "insert")
    updates = change_batch(changes, spec.name, "update")
    deletes = change_batch(changes, spec.name, "delete")
    rejected = inserts.limit(0).select("change_seq")
    if spec.name == "account":
        outcome = _registration_outcome(table, inserts, deletes)
        rejected = _refusals(outcome)
        inserts = outcome.filter("accepted").drop("accepted", "reason")
    new_rows = _numbered_inserts(spec, table, inserts)

    key = spec.key
    # Lifetimes matter only for ids the batch names, so stored ids are first
    # cut to those targets: every later step is sized by the batch, and the
    # stored table is touched only by a semi-join and the final overlay.
    targets = updates.select(F.col("target_id").alias(key)).unionByName(
        deletes.select(F.col("target_id").alias(key))
    ).distinct()
    stored = table.select(key).join(targets, key, "left_semi").distinct()
    born = stored.withColumn("born", F.lit(-1).cast("bigint")).unionByName(
        new_rows.select(key, F.col("change_seq").alias("born"))
    )
    ends = (
        deletes.select(F.col("target_id").alias(key), F.col("change_seq").alias("del_seq"))
        .join(born, key)
        .filter(F.col("del_seq") > F.col("born"))
        .groupBy(key).agg(F.min("del_seq").alias("died"))
    )
    lives = born.join(ends, key, "left")
    live_updates = (
        updates.withColumn(key, F.col("target_id"))
        .join(lives, key)
        .filter((F.col("change_seq") > F.col("born"))
                & (F.col("died").isNull() | (F.col("change_seq") < F.col("died"))))
    )
    final_updates = _latest_updates(spec, live_updates)
    dead = ends.select(key)
    all_rows = table.select(*spec.columns).unionByName(new_rows.drop("change_seq"))
    result = _overlay(spec, all_rows.join(dead, key, "left_anti"), final_updates)
    return Applied(
        table=result,
        inserted=new_rows.select(key, "change_seq"),
        updated=live_updates.select(key, "change_seq"),
        deleted=ends.select(key, F.col("died").alias("change_seq")),
        rejected=rejected,
    )
