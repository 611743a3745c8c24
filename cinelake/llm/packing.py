"""Packing documents into training sequences of near-equal length.

Every document becomes its token ids and one closing id. Whole sequences are cut
off long documents first. What remains is cut into pieces short enough to
balance, and the pieces are divided over windows by multiway differencing
(Karmarkar and Karp): partial partitions are merged so that the heaviest windows
of one meet the lightest of the other, which leaves all windows nearly equal.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tokens import encoder, tokenizer_path
from cinelake.sources.lake import materialize

CAPACITY = 1024
PIECE = 256
GROUP_PIECES = 1024
END_ID = 0

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PACKED = f"{PIECES}, sequence_id bigint, offset bigint"


def difference(lengths: list[int], k: int) -> list[list[int]]:
    """Divide items over `k` windows of near-equal sums; returns the items' places by window.

    A partial partition is a list of (sum, items) over its windows that are not
    empty, heaviest first. The two partitions with the largest spread are merged
    until one is left.
    """
    heap = [(-n, i, [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        if len(a) < len(b):
            a, b = b, a
        apart = k - len(b)  # windows of `a` that meet an empty window of `b`
        met = [(s + t, x + y) for (s, x), (t, y) in zip(a[apart:], reversed(b))]
        merged = sorted(a[:apart] + b[: len(b) - len(met)] + met, key=lambda w: -w[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == k else 0)
        heapq.heappush(heap, (-spread, order, merged))
        order += 1
    return [items for _, items in heap[0][2]] if heap else []


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most `capacity`; their number rises while the fullest one exceeds it."""
    k = -(-sum(lengths) // capacity)
    while True:
        windows = difference(lengths, k)
        if max((sum(lengths[i] for i in w) for w in windows), default=0) <= capacity:
            return windows
        k += 1


def _cuts(n_tokens: int, capacity: int, piece: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's whole sequences, then of the pieces of the rest."""
    start = 0
    while start < n_tokens:
        size = capacity if n_tokens - start >= capacity else min(piece, n_tokens - start)
        yield start, size
        start += size


def _cut_documents(path: str, capacity: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py()), END_ID).astype("<u4").tobytes()
                total = len(ids) // 4
                for start, size in _cuts(total, capacity, piece):
                    rows.append((doc_id, start, size, zlib.crc32(ids[4 * start:4 * (start + size)]), total))
            columns = zip(*rows) if rows else [[]] * 5
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def _pack_group(capacity: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        lengths = pieces["length"].tolist()
        window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for w, items in enumerate(pack(lengths, capacity)):
            at = 0
            for i in items:
                window[i], offset[i], at = w, at, at + lengths[i]
        # Even numbers: whole sequences take the odd ones.
        ids = 2 * ((pieces["_group"].to_numpy(np.int64) << 24) + window)
        return pieces.drop(columns="_group").assign(sequence_id=ids, offset=offset)

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    piece: int = PIECE,
    group_pieces: int = GROUP_PIECES,
    root: str | None = None,
) -> DataFrame:
    """One row per piece: which ids of which document lie where in which sequence.

    Pieces are balanced in groups of about `group_pieces`, dealt out evenly
    whatever documents they come from, so a group's work is bounded and the last
    window of a group costs at most a small share of padding. Null and empty
    texts have the closing id alone. Repeated rows are packed each time. Null ids
    are kept; other columns are ignored.
    """
    path = tokenizer_path(tokenizer)
    pieces = materialize(
        docs.select("doc_id", "text").mapInArrow(_cut_documents(path, capacity, piece), PIECES), root
    ).withColumn("_row", F.monotonically_increasing_id())
    whole = pieces.filter(F.col("length") == capacity)
    rest = pieces.filter(F.col("length") < capacity)
    groups = max(1, -(-rest.count() // group_pieces))
    packed = (
        rest.withColumn("_group", F.pmod("_row", F.lit(groups))).drop("_row")
        .groupBy("_group").applyInPandas(_pack_group(capacity), PACKED)
    )
    alone = whole.withColumns({"sequence_id": 2 * F.col("_row") + 1, "offset": F.lit(0).cast("bigint")})
    return packed.unionByName(alone.drop("_row"))
