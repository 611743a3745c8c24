"""Tokens of two tokenizers laid over each other, against a version that compares all token ranges of a text."""

from __future__ import annotations

import glob
import os
import uuid
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm import alignment
from cinelake.llm.perfect_hash import PerfectHash
from cinelake.llm.tokens import _BYTE_OF
from cinelake.sources.lake import lake_root

SCHEMA = "doc_id bigint, text string, pairs string"

# Made up for the tests, with odd white space, marks that a tokenizer changes and special tokens' strings.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "The quick brown fox.\n\nNew  lines \n and   spaces ", " led by a space",
    None, "", " ", "\t\n x \n  y", "<|endoftext|> and <s> as text", "Ünïcödé 中文字符 🙂 don't 1234", "holds ▁ itself",
    "unhappiness antidisestablishmentarianism " * 30, "The quick brown fox jumps over the lazy dog.",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(rows, files):
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    docs, held = [], Counter()
    for doc_id, text in rows:
        full = " " + (text or "")
        a = [(i, bytes(_BYTE_OF[c] for c in first.id_to_token(i))) for i in first.encode(full, add_special_tokens=False).ids]
        b = [
            (i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
            for i in second.encode(text or "")
        ]
        if not text or any(b"".join(x for _, x in side) != full.encode() for side in (a, b)):
            docs.append((doc_id, None, [], 0, 0))
            continue
        ranges = []
        for side in (a, b):
            ends = np.cumsum([len(x) for _, x in side]).tolist()
            ranges.append([(i, start, end) for (i, _), start, end in zip(side, [0, *ends], ends)])
        links = [(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e]
        ends = sorted({e for _, _, e in ranges[0]} & {e for _, _, e in ranges[1]})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in ranges)
            for start, end in zip([0, *ends], ends)
        ]
        held.update(set(links))
        docs.append((doc_id, groups, links, len(a), len(b)))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return sorted(((
        doc_id, n_a, n_b, len(groups or []), len(links), sum(held[x] == most[x[0]] for x in links),
        sum(held[x] for x in links), ";".join(groups or []),
    ) for doc_id, groups, links, n_a, n_b in docs), key=repr)


@pytest.mark.parametrize("lane, block", [(4096, 4 << 20), (1, 100)])
def test_links_groups_and_counts(spark, files, monkeypatch, lane, block):
    monkeypatch.setattr(alignment, "LANE", lane)
    monkeypatch.setattr(alignment, "FAN", 2)
    monkeypatch.setattr(alignment, "BLOCK", block)
    rows = [*enumerate(TEXTS), (None, "no id"), (0, TEXTS[0])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, alignment.align_tokens(docs, *files).collect()), key=repr)
    assert got == plain(rows, files)


def test_white_space_and_lost_characters_anywhere(spark, files):
    """Texts made up for the test, from few characters in any order."""
    choose = np.random.default_rng(1).choice
    letters = [" ", " ", " ", "\n", "\xa0", "\u2028", "\x1c", "a", "the", "'s", "é", "中", "7", "▁"]
    rows = [(i, "".join(choose(letters[:-1] if i % 4 else letters, i % 40))) for i in range(400)]
    docs = spark.createDataFrame([(*r, "") for r in rows], SCHEMA).repartition(2)
    assert sorted(map(tuple, alignment.align_tokens(docs, *files).collect()), key=repr) == plain(rows, files)


def test_texts_are_encoded_once_and_many_words_at_a_time(files, monkeypatch):
    """The second pass takes the tokens that the first one stored."""
    calls, encode = [], alignment.Aligner._first_ids
    monkeypatch.setattr(alignment.Aligner, "_first_ids", lambda self, text: calls.append(text) or encode(self, text))
    monkeypatch.setattr(alignment, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    text = " ".join(f"word{i}" for i in range(500))
    stored, = alignment._first_pass(*files)(iter([pa.RecordBatch.from_pylist([{"doc_id": 1, "text": text}])]))
    assert 0 < len(calls) < 50
    calls.clear()
    row, = stored.to_pylist()
    found = [{"pairs": p["pairs"], "counts": p["docs"], "highest": [True] * len(p["docs"])} for p in row.pop("pieces")]
    looked_up = pa.struct([("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("highest", pa.list_(pa.bool_()))])
    stored = stored.drop_columns("pieces").append_column("found", pa.array([found], pa.list_(looked_up)))
    result, = alignment._second_pass(*files)(iter([stored]))
    assert not calls
    assert tuple(result.to_pylist()[0][c] for c in ("doc_id", "n_a", "n_b", "groups")) == tuple(
        plain([(1, text)], files)[0][i] for i in (0, 1, 2, 7)
    )


def test_no_documents(spark, files):
    empty = spark.createDataFrame([], SCHEMA)
    assert alignment.align_tokens(empty, *files).count() == 0
    nothing = spark.createDataFrame([(1, None, None)], SCHEMA)
    assert alignment.align_tokens(nothing, *files).first()[1:] == (0, 0, 0, 0, 0, 0, "")


def test_perfect_hash_fills_every_place_once():
    for size in (0, 1, 2, 1000, 50_000):
        keys = np.random.default_rng(size).choice(1 << 40, size, replace=False)
        function = PerfectHash.from_bytes(PerfectHash.over(keys).to_bytes())
        assert sorted(function.places(keys).tolist()) == list(range(size))
        bits = sum(len(level) for level in function.levels)
        assert bits <= 5 * size + 64


def test_stored_blocks_are_read_few_at_a_time(spark, files, monkeypatch):
    """However many blocks a task writes, neither it nor a later reader holds more than a few of them."""
    monkeypatch.setattr(alignment, "BLOCK", 1 << 20)
    stored = []

    def kept(df, root=None, options=None):
        location = f"{lake_root(spark)}/kept-{uuid.uuid4().hex}"
        df.write.options(**options or {}).parquet(location)
        stored.append(location)
        return spark.read.parquet(location)

    monkeypatch.setattr(alignment, "materialize", kept)
    numbers = F.transform(F.sequence(F.lit(1), F.lit(60_000)), lambda x: F.hex(F.xxhash64(x, "id")))
    docs = spark.range(0, 24, 1, 1).select(F.col("id").alias("doc_id"), F.array_join(numbers, " ").alias("text"))
    alignment.align_tokens(docs.withColumn("text", F.substring("text", 1, 1 << 20)), *files)
    groups = [
        (meta.row_group(i).num_rows, meta.row_group(i).total_byte_size)
        for f in glob.glob(f"{stored[0].removeprefix('file:')}/*.parquet") for meta in [pq.ParquetFile(f).metadata]
        for i in range(meta.num_row_groups)
    ]
    assert sum(rows for rows, _ in groups) >= 24
    assert max(size for _, size in groups) < 24 << 20, groups
