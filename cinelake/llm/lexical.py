"""Ranked search by words over an index of impact-sorted lists.

The index holds, for blocks of documents, every term's documents in descending
order of what the term can add to their score. A search reads the lists of its
terms side by side from the top and never looks a document up (the "no random
access" method). What has been read gives each document a lower bound; the next
entry of every list in which it has not turned up yet limits what may be added,
which gives an upper bound. Reading goes on until no other document can reach or
tie with the best ones and their own scores are final.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.blocks import text_blocks
from cinelake.sources.lake import materialize

BLOCK = 8 << 20  # bytes of text that one block of the index covers
QUERIES = 1024  # queries that read a block's lists together
FIRST_READ = 64  # entries of each list that the first step reads; every further step doubles them

# Letters and digits of ASCII and everything beyond ASCII; the same for characters and for bytes of UTF-8.
# The other characters are listed one by one: Java finds those in one table, but tries ranges in turn.
TERM = "[^" + "".join(rf"\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
_TERM_BYTES = re.compile(TERM.encode())

_INDEX = "block bigint, term string, n_docs int, docs array<int>, impacts array<int>, doc_ids array<bigint>"
_FOUND = "item_id bigint, doc_id bigint, score bigint"


def terms(text: str | None) -> list[bytes]:
    """The terms in order; of capitals only A to Z are lower-cased."""
    return _TERM_BYTES.findall((text or "").encode().lower())


def query_terms(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(TERM), 0)


def _totals(docs: DataFrame) -> DataFrame:
    """The number of documents with a term and of all terms; a step of its own counts each text once for both."""
    sizes = docs.select(F.regexp_count("text", F.lit(TERM)).alias("size"))
    return sizes.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0)))


def _indexed(documents: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(text_blocks(batches, BLOCK)):
            block = block.sort_by("doc_id")  # so that smaller numbers in a block are smaller ids
            found = [terms(text) for text in block["text"].to_pylist()]
            known: dict[bytes, int] = {}
            term = np.array([known.setdefault(t, len(known)) for words in found for t in words], np.int64)
            sizes = np.array(list(map(len, found)), np.int64)
            held, times = np.unique(term * len(found) + np.repeat(np.arange(len(found)), sizes), return_counts=True)
            term, doc = np.divmod(held, len(found))
            damping = 25 + 75 * sizes[doc] * documents // length if length else doc
            impact = 1_000_000_000 * times // (1000 * times + 8 * damping)
            order = np.lexsort((doc, -impact, term))
            starts = np.searchsorted(term, np.arange(len(known) + 1))
            lists = lambda values: pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values[order], pa.int32()))
            own = pa.repeat(TaskContext.get().partitionId() << 32 | number, len(known) + 1)
            ids = pa.array([*[None] * len(known), block["doc_id"].to_pylist()], pa.list_(pa.int64()))
            none = pa.nulls(1, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([
                own, pa.array([*[t.decode() for t in known], None], pa.string()),
                pa.array([*np.diff(starts), np.count_nonzero(sizes)], pa.int32()),
                pa.concat_arrays([lists(doc), none]), pa.concat_arrays([lists(impact), none]), ids,
            ], ["block", "term", "n_docs", "docs", "impacts", "doc_ids"])

    return run


def build_index(docs: DataFrame, root: str | None = None) -> DataFrame:
    """Write the index of all documents with a doc_id and return it.

    One row per block and term, and one without a term that lists the block's
    doc_ids and counts those with a term. An impact is floor(1e9 * tf / (1000 * tf + 8 * m)), m growing from 25
    with the document's length against the mean. Null text has no terms.
    """
    narrow = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).filter("doc_id IS NOT NULL")
    documents, length = _totals(narrow).first()
    return materialize(narrow.mapInArrow(_indexed(documents, length), _INDEX), root)


def best(
    lists: list[tuple[int, np.ndarray, np.ndarray]], size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the k documents that score highest, smaller numbers first among equals.

    `lists` has for each term its weight, its documents and their impacts in
    descending order; a score sums weight times impact. Only scores above 0 count.
    """
    lower, missing = np.zeros(size, np.int64), np.ones((len(lists), size), bool)
    read, step = 0, FIRST_READ
    while True:
        for row, (weight, docs, impacts) in enumerate(lists):
            part = docs[read:read + step]
            lower[part] += weight * impacts[read:read + step]
            missing[row, part] = False
        read, step = read + step, 2 * step
        following = [int(weight * impacts[read]) if read < len(impacts) else 0 for weight, _, impacts in lists]
        upper = lower.copy()
        for more, unread in zip(following, missing):
            if more:
                upper += more * unread
        floor = max(1, np.partition(lower, size - k)[size - k] if size > k else 0)
        able = np.flatnonzero(upper >= floor)
        if np.array_equal(upper[able], lower[able]):
            order = able[np.lexsort((able, -lower[able]))][:k]
            return order, lower[order]


def _searched(k: int):
    def run(rows: pa.Table) -> pa.Table:
        found, ids, by_item = [], None, {}
        for row in range(len(rows)):
            if not rows["term"][row].is_valid:
                ids = rows["doc_ids"][row].values.to_numpy()
                continue
            docs, impacts = (rows[name][row].values.to_numpy().astype(np.int64) for name in ("docs", "impacts"))
            for use in rows["uses"][row].as_py():
                by_item.setdefault(use["item_id"], []).append((use["weight"], docs, impacts))
        for item, lists in by_item.items():
            docs, scores = best(lists, len(ids), k)
            found.append(pa.table({"item_id": pa.repeat(item, len(docs)), "doc_id": ids[docs], "score": scores}))
        empty = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]).empty_table()
        return pa.concat_tables([empty, *found])

    return run


def ranked_search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score: the k best documents for every query (item_id, text).

    A term weighs floor(1000 * ln((2N + 2) / (2df + 1))), N being the number of
    documents with a term and df the number with this one, and counts as often as
    the query has it. Documents that score 0 are no result; equal scores go by
    doc_id. Rows that repeat a doc_id are ranked each. Queries without an id or
    without terms find nothing; those that repeat an id are taken as one text.
    """
    asked = (
        queries.filter("item_id IS NOT NULL")
        .select(F.col("item_id").cast("bigint"), F.explode(query_terms(F.col("text"))).alias("term"))
        .groupBy("item_id", "term").agg(F.count("*").alias("times"))
    )
    heads = index.filter("term IS NULL").select("block", "n_docs", "doc_ids")
    documents = heads.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    held = (
        index.select("term", "n_docs").join(asked.select("term").distinct(), "term", "left_semi")
        .groupBy("term").agg(F.sum("n_docs").alias("df"))
    )
    groups = -(-asked.select("item_id").distinct().count() // QUERIES)
    weight = F.floor(1000 * F.ln((2 * documents + 2) / (2 * F.col("df") + 1))) * F.col("times")
    uses = (
        asked.join(held, "term")
        .groupBy("term", F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("part"))
        .agg(F.collect_list(F.struct("item_id", weight.alias("weight"))).alias("uses"))
    )
    lists = index.select("block", "term", "docs", "impacts").join(uses, "term")
    named = heads.select("block", "doc_ids", F.explode(F.expr(f"sequence(0L, {max(groups, 1) - 1}L)")).alias("part"))
    found = lists.unionByName(named, allowMissingColumns=True).groupBy("block", "part").applyInArrow(_searched(k), _FOUND)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("item_id", "rank", "doc_id", "score")
    )
