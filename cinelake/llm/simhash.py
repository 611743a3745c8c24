"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's distances to a set of reference fingerprints bound its distance
to any other fingerprint: two that differ in few bits have nearly equal
distances to every reference. The table of these distances therefore finds and
discards pairs before their bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.sources.lake import materialize

BITS = 64
REFERENCES = 12
BUCKET_LIMIT = 48
_STEP = 1 << 16


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def reference_fingerprints(count: int = REFERENCES) -> list[int]:
    """Fixed pseudo-random fingerprints, as signed 64-bit integers."""
    return [_signed(xxhash.xxh64_intdigest(str(i))) for i in range(count)]


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over all word shingles of a text, as a signed 64-bit integer.

    A-Z are lower-cased; words are runs of characters other than space, tab, line
    feed, vertical tab, form feed and carriage return. A bit is 1 if it is set in
    over half of the shingles' hashes. A text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    cuts = map(slice, starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(42)), dtype=">u8")
    counts = sum(
        np.unpackbits(hashes[i:i + _STEP].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), _STEP)
    )
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def _with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fp) of every document, and its `_row` where the input has one."""
    others = [c for c in ("doc_id", "_row") if c in docs.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in others], pa.array(values, pa.int64())], [*others, "fp"]
            )

    return docs.select(*others, "text").mapInArrow(run, ", ".join(f"{c} bigint" for c in [*others, "fp"]))


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _band_masks(bands: int) -> list[int]:
    edges = [BITS * i // bands for i in range(bands + 1)]
    return [_signed(sum(1 << bit for bit in range(lo, hi))) for lo, hi in zip(edges, edges[1:])]


def similar_pairs(points: DataFrame, max_bits: int, root: str | None = None) -> DataFrame:
    """Links a, b that join all of the distinct fingerprints `fp` within `max_bits` of each other.

    The distances to each reference are kept in `max_bits` + 1 bands of bits. Of
    two fingerprints within `max_bits`, at least one band is untouched, so in it
    both have the same distance to every reference: that row of distances is the
    join key. Pairs whose whole distances to some reference differ by more than
    `max_bits` are discarded, and the rest are compared bit by bit.

    A key that more than BUCKET_LIMIT fingerprints share gets no pairs. Its
    members are linked through the points between them instead, so the work grows
    with the members and not with their square.
    """
    references = reference_fingerprints()
    bands = materialize(reduce(DataFrame.union, [
        points.select(
            F.lit(i).alias("band"),
            F.xxhash64(*[
                F.bit_count(F.col("fp").bitwiseXOR(F.lit(r)).bitwiseAND(F.lit(mask))) for r in references
            ]).alias("key"),
            "fp",
        )
        for i, mask in enumerate(_band_masks(max_bits + 1))
    ]), root)
    sizes = bands.groupBy("band", "key").agg(F.count("*").alias("members")).filter("members > 1")
    shared = materialize(bands.join(sizes, ["band", "key"]), root)

    small = shared.filter(F.col("members") <= BUCKET_LIMIT).drop("members")
    x, y = small.withColumnRenamed("fp", "a"), small.withColumnRenamed("fp", "b")
    farthest = F.greatest(*[
        F.abs(_distance(F.col("a"), F.lit(r)) - _distance(F.col("b"), F.lit(r))) for r in references
    ])
    compared = (
        x.join(y, ["band", "key"])
        .filter(F.col("a") < F.col("b"))
        .filter(farthest <= max_bits)
        .filter(_distance(F.col("a"), F.col("b")) <= max_bits)
        .select("a", "b")
    )
    crowded = shared.filter(F.col("members") > BUCKET_LIMIT).select("fp").distinct()
    return compared.union(_links_through_neighbours(crowded, max_bits))


def _ball(radius: int) -> list[int]:
    """Masks that change at most `radius` bits."""
    return [
        _signed(sum(1 << bit for bit in bits))
        for r in range(radius + 1) for bits in combinations(range(BITS), r)
    ]


def _links_through_neighbours(points: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all points within `max_bits` of each other, without comparing pairs.

    Two points are within `max_bits` exactly if changing half of the bits leads
    both to a common point. For an odd limit one side may change one bit more.
    """
    inner, outer = _ball(max_bits // 2), _ball(max_bits - max_bits // 2)
    near = points.select("fp", F.posexplode(F.array(*map(F.lit, outer))).alias("place", "mask"))
    near = near.withColumn("via", F.col("fp").bitwiseXOR(F.col("mask")))
    first = near.filter(F.col("place") < len(inner)).groupBy("via").agg(F.min("fp").alias("b"))
    return near.join(first, "via").filter("fp != b").select(F.col("fp").alias("a"), "b").distinct()


def _groups(points: DataFrame, max_bits: int, root: str | None) -> DataFrame:
    """Adds `component` to rows with distinct fingerprints `fp`: equal for all that links connect."""
    roots = connected_components(similar_pairs(points.select("fp"), max_bits, root), root)
    return points.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, root: str | None = None
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every document.

    Documents whose fingerprints differ in at most `max_bits` bits are linked, and
    component_id is the smallest doc_id reachable over links. Null text counts as
    empty; all documents without words share fingerprint 0. Repeated rows are
    kept. A null id never names a component unless all its members have none.
    """
    prints = materialize(_with_fingerprints(docs.select("doc_id", "text"), shingle), root)
    points = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), root)
    grouped = _groups(points, max_bits, root)
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(grouped.join(names, "component").select("fp", "component_id"), root)
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2, root: str | None = None) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id.

    Rows are told apart by place, so of rows that repeat with their id one stays,
    and different texts under one id are judged each by its own group. A document
    without an id stays only if its whole group has none.
    """
    rows = materialize(docs.select(F.struct(*docs.columns).alias("_doc"), F.monotonically_increasing_id().alias("_row")), root)
    prints = materialize(_with_fingerprints(rows.select("_doc.doc_id", "_doc.text", "_row"), shingle), root)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    points = materialize(prints.groupBy("fp").agg(F.min(place).alias("first")), root)
    stay = _groups(points, max_bits, root).groupBy("component").agg(F.min("first").alias("first")).select("first._row")
    # Fewer rows go than stay, and only their places meet the texts.
    go = materialize(prints.select("_row").join(stay, "_row", "left_anti"), root)
    return rows.join(go, "_row", "left_anti").select("_doc.*")
