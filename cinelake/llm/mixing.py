"""Mixing sources to target weights, with a limit on how often a source repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.words import count_words, first_words
from cinelake.sources.lake import materialize

BUCKETS = 4096


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Adds `weight`: the given weights in turn, by the sources' code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))).cast("int") + 1)
    )


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds `target` to rows of (source, source_size, weight): the words to take from each source.

    All targets together are `share` of all words. A source is full at
    `max_epochs` times its size, and what it can't take goes to the others by
    weight. With sources in order of how soon they fill (capacity per weight),
    the full ones come first, so running sums give the level of the rest.
    """
    all_rows = Window.partitionBy()
    soonest = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    ranked = sources.withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs))).withColumns({
        "_budget": F.sum("source_size").over(all_rows) * F.lit(float(share)),
        "_full": F.coalesce(F.sum("_cap").over(before), F.lit(0.0)),
        "_weights": F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
    }).withColumn("_level", (F.col("_budget") - F.col("_full")) / F.col("_weights"))
    # The level at the first source that doesn't fill holds for all from there on.
    level = F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_cap"), F.col("_level"))).over(all_rows)
    return ranked.withColumn(
        "target", F.least("_cap", F.coalesce(level * F.col("weight"), F.col("_cap")))
    ).select("source", "source_size", "weight", "target")


def _with_shares(
    rows: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float, seed: int, root: str | None
) -> DataFrame:
    """Adds source_size, target and what to take of each row: `_whole` times all of it and `_part` words more."""
    rows = rows.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
    rows = rows.withColumn("_bucket", F.pmod(F.shiftrightunsigned("_order", 20), F.lit(BUCKETS)))
    buckets = materialize(rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_in_bucket")), root)
    sizes = buckets.groupBy("source").agg(F.sum("_in_bucket").alias("source_size"))
    targets = fill_targets(cycled_weights(sizes, weights), share, max_epochs).withColumn(
        "_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("_rest", F.round(F.col("target") - F.col("_whole") * F.col("source_size")).cast("bigint"))

    # For each source one row: buckets below `_cut` are taken whole, those beyond it not at all,
    # and of the bucket itself `_left` words.
    in_order = Window.partitionBy("source").orderBy("_bucket")
    fits = F.sum("_in_bucket").over(in_order) <= F.col("_rest")
    ends = (
        buckets.withColumnRenamed("source", "_source")
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .select("source", "source_size", "target", "_whole", "_rest", "_bucket", "_in_bucket", fits.alias("_fits"))
        .groupBy(F.col("source").alias("_source")).agg(
            *[F.first(c).alias(c) for c in ("source_size", "target", "_whole")],
            F.coalesce(F.min(F.when(~F.col("_fits"), F.col("_bucket"))), F.lit(BUCKETS)).alias("_cut"),
            (F.first("_rest") - F.coalesce(F.sum(F.when(F.col("_fits"), F.col("_in_bucket"))), F.lit(0))).alias("_left"),
        )
    )
    planned = rows.join(materialize(ends, root), F.col("source").eqNullSafe(F.col("_source")))
    documents = (
        Window.partitionBy("source").orderBy("_order", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    left = F.col("_left") - F.coalesce(F.sum("size").over(documents), F.lit(0))
    cut = planned.filter("_bucket = _cut").withColumn("_part", F.least("size", F.greatest(F.lit(0), left)))
    others = planned.filter("_bucket != _cut").withColumn("_part", F.when(F.col("_bucket") < F.col("_cut"), F.col("size")).otherwise(0))
    return cut.unionByName(others)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 7,
    root: str | None = None,
) -> DataFrame:
    """doc_id, size, source_size, target and taken (in words) for every document.

    Every document of a source is taken as many whole times as the target holds
    the source; the rest of the target is a seeded sample of its documents, in
    the order of a hash, the last of them cut to fit. So each source takes its
    target to the word, and reruns agree.

    Null text has no words. Documents with null source are a source of their own.
    Repeated rows are separate documents. Other columns are ignored.
    """
    rows = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), root)
    return _with_shares(rows, weights, share, max_epochs, seed, root).select(
        "doc_id", "size", "source_size", "target",
        (F.col("_whole") * F.col("size") + F.col("_part")).cast("bigint").alias("taken"),
    )


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 7,
    root: str | None = None,
) -> DataFrame:
    """The mix itself: each document as often as `mix_sources` takes it, with the columns of `docs`.

    A document that is taken in part keeps its first words. `n_chars`, where
    present, is the length of the text that is left. Documents without words are
    repeated as their source is.
    """
    rows = docs.select(
        "doc_id", "source", count_words(F.col("text")).alias("size"), F.struct(*docs.columns).alias("_doc")
    )
    text, size, part = F.col("_doc.text"), F.col("size"), F.col("_part")
    whole = F.array_repeat(text, (F.col("_whole") + F.when(part == size, 1).otherwise(0)).cast("int"))
    cut = F.when((part > 0) & (part < size), F.array(first_words(text, part))).otherwise(F.array().cast("array<string>"))
    taken = _with_shares(rows, weights, share, max_epochs, seed, root).select(
        "_doc", F.explode(F.concat(whole, cut)).alias("_text")
    )
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("bigint")}
    return taken.select(*[changed.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns])
