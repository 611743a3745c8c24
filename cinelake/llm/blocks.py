"""Rows regrouped into blocks of bounded text, for work that pays off over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROW = 64  # what a row counts beside its text


def text_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows in order, in tables of about `size` bytes of text each; a longer text stands in one by itself or ends one."""
    held, room = [], size
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths.astype(np.int64) + ROW), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + room, "right")))
            held.append(batch.slice(start, stop - start))
            room -= ends[stop - 1] - before
            if room <= 0 or stop < len(batch):
                yield pa.Table.from_batches(held)
                held, room = [], size
            start = stop
    if held:
        yield pa.Table.from_batches(held)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several runs, one after another: starts[0], starts[0] + 1, ..., starts[1], ..."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order."""
    values = np.sort(values)
    return values[np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))] if len(values) else values
