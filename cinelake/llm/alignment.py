"""How the tokens of two tokenizers lie over each other, counted over a corpus.

Both tokenizers cut the same bytes. Two tokens are linked where their byte
ranges overlap. The first pass over the documents finds the linked id pairs.
A minimal perfect hash over the distinct pairs gives each a place in a dense
vector, so documents are counted by adding up vectors, in a tree. The second
pass lays the stored tokens over each other again and looks up how common each
link is.

Pairs are kept in a fixed number of shards by the first id. A shard can hold no
more pairs than its ids times the second vocabulary, so its vectors have a
bound that no corpus exceeds.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.blocks import distinct, ragged, text_blocks
from cinelake.llm.perfect_hash import PerfectHash
from cinelake.llm.tokens import _BYTE_OF, TokenEncoder
from cinelake.sources.lake import materialize

BLOCK = 4 << 20  # bytes of text that are aligned together
SHARDS = 256
LANE = 4096  # blocks whose pairs are added up, or looked up, in one step
FAN = 64  # vectors added up in one step
BLOCKS_PER_TASK = 4  # blocks that a task of the second pass gets on average
RUN = 64  # stretches that are encoded in one call

# A block is a row of several megabytes. Parquet's writer would hold a hundred before it looks at their size, and readers take a row group at once.
_STORED = {"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}

_PIECES = "pieces array<struct<shard: int, pairs: array<bigint>, docs: array<bigint>>>"
_BLOCKS = f"block bigint, doc_ids array<bigint>, lengths array<int>, sequence binary, n_a binary, n_b binary, a binary, b binary, {_PIECES}"
_COUNTS = "shard int, lane bigint, counts array<bigint>"
_FOUND = "block bigint, pairs array<bigint>, counts array<bigint>, highest array<boolean>"
_RESULT = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "n_best bigint, count_sum bigint, groups string"
)


@dataclass
class Stretches:
    """Texts cut at each single space between other characters. Neither tokenizer lets a token span such a place."""

    lengths: np.ndarray  # stretches of each text; none if it is null or empty
    sequence: np.ndarray  # all texts' stretches, as numbers of different ones
    different: pa.Array
    open: np.ndarray  # whether white space begins or ends the stretch, so that it can't stand beside others

    @classmethod
    def of(cls, texts: pa.Array, local: bool) -> Stretches:
        """Without `local`, every text is one stretch."""
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), None, texts)
        if not local:
            coded = texts.drop_null().dictionary_encode()
            return cls(texts.is_valid().to_numpy(False).astype(np.int64), *_numbered(coded), np.ones(len(coded.dictionary), bool))
        words = pc.split_pattern(texts, " ")
        lengths = pc.fill_null(pc.list_value_length(words), 0).to_numpy().astype(np.int64)
        words = words.flatten()
        number, different = _numbered(words.dictionary_encode())
        known = different.to_numpy(False).tolist()
        before = np.array([not w or w[0].isspace() for w in known], bool)[number]
        after = np.array([not w or w[-1].isspace() for w in known], bool)[number]
        cut = ~before
        cut[1:] &= ~after[:-1]
        ends = np.cumsum(lengths)
        cut[(ends - lengths)[lengths > 0]] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(cut))[:len(starts)]
        if not cut.all():
            number, different = _numbered(pc.binary_join(_lists(stops, words), " ").dictionary_encode())
        is_open = np.zeros(len(different), bool)
        is_open[number] = before[starts] | after[stops - 1]
        return cls(np.diff(np.concatenate([[0], np.cumsum(cut)])[ends], prepend=0), number, different, is_open)


@dataclass
class Tokens:
    """Ids of a list of stretches by both tokenizers; a stretch has none if a tokenizer does not keep its bytes."""

    n_a: np.ndarray
    n_b: np.ndarray
    a: np.ndarray
    b: np.ndarray

    def packed(self) -> dict[str, bytes]:
        """Each array as a byte for the width of its numbers, and the numbers."""
        kinds = {name: np.min_scalar_type(values.max(initial=0)) for name, values in vars(self).items()}
        return {name: bytes([kinds[name].itemsize]) + values.astype(kinds[name]).tobytes() for name, values in vars(self).items()}

    @classmethod
    def unpacked(cls, **stored: bytes) -> Tokens:
        return cls(**{name: np.frombuffer(v, f"u{v[0]}", offset=1).astype(np.int64) for name, v in stored.items()})


@dataclass
class Aligned:
    """Links and groups of a list of stretches; `links` are offsets into `pairs`."""

    tokens: Tokens
    groups_to: np.ndarray  # groups up to the end of each stretch
    links: np.ndarray
    pairs: np.ndarray  # first id times the second vocabulary's size, plus second id
    to_a: np.ndarray  # up to which of all ids each group goes
    to_b: np.ndarray

    @property
    def same(self) -> np.ndarray:
        """Whether both tokenizers keep the stretch's bytes."""
        return self.tokens.n_a > 0

    def groups(self) -> pa.Array:
        """Each stretch's groups as `a1,a2|b1;a3|b2,b3`."""
        a, b = (
            pc.binary_join(_lists(to, pa.array(ids).cast(pa.string())), ",")
            for ids, to in ((self.tokens.a, self.to_a), (self.tokens.b, self.to_b))
        )
        return pc.binary_join(_lists(self.groups_to, pc.binary_join_element_wise(a, b, "|")), ";")


def _numbered(coded: pa.DictionaryArray) -> tuple[np.ndarray, pa.Array]:
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _lists(ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    """The values in lists that go up to each end."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


class Aligner:
    """A byte-level BPE file and a sentencepiece model. Special tokens' strings are plain text to both."""

    def __init__(self, first: str, second: str) -> None:
        import sentencepiece

        self.first = TokenEncoder(first)
        self.first.library.encode_special_tokens = True
        vocab = json.loads(Path(first).read_text(encoding="utf-8"))["model"]["vocab"]
        first_bytes = {i: bytes(_BYTE_OF[c] for c in word) for word, i in vocab.items() if set(word) <= _BYTE_OF.keys()}
        self.first_bytes = pa.array([first_bytes.get(i, b"") for i in range(max(vocab.values()) + 1)], pa.binary())
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        self.width = self.second.vocab_size()
        pieces = [self.second.id_to_piece(i) for i in range(self.width)]
        self.second_bytes = pa.array([
            bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ], pa.binary())
        self.local = not any(re.search("[^▁]▁", p) for p in pieces)
        self.sizes = [pc.binary_length(of).to_numpy().astype(np.int64) for of in (self.first_bytes, self.second_bytes)]

    def _first_ids(self, text: str) -> list[int]:
        if self.first.ranks is not None:
            try:
                return self.first.ranks.encode_ordinary(text)
            except ValueError:
                pass  # white space for about a million characters is more than its splitter can hold
        return self.first.library.encode(text, add_special_tokens=False).ids

    def encode(self, stretches: Stretches) -> Tokens:
        """Every stretch as it stands after a space, which the second tokenizer adds itself."""
        alone = stretches.open | np.concatenate([[True], stretches.open[:-1]])[:len(stretches.open)]
        starts = np.flatnonzero(alone | (np.arange(len(alone)) % RUN == 0))
        stops = np.append(starts[1:], len(alone))[:len(starts)]
        a, b, same = self._encode(pc.binary_join(_lists(stops, stretches.different), " ").to_pylist())
        lengths = pc.binary_length(stretches.different).to_numpy().astype(np.int64) + 1
        for run in np.flatnonzero(~same):
            at = slice(starts[run], stops[run])
            *both, kept = self._encode(stretches.different[at].to_pylist())
            a[run], b[run] = (list(chain.from_iterable(ids for ids, ok in zip(side, kept) if ok)) for side in both)
            lengths[at] *= kept
        a, b = (np.array(list(chain.from_iterable(side)), np.int64) for side in (a, b))
        n_a, n_b = (
            np.diff(np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(lengths), "right"), prepend=0)
            for ids, sizes in zip((a, b), self.sizes)
        )
        return Tokens(n_a, n_b, a, b)

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        a = [self._first_ids(" " + text) for text in texts]
        b = self.second.encode(texts, num_threads=1) if texts else []
        return a, b, self._same(texts, a, b)

    def align(self, tokens: Tokens) -> Aligned:
        """Between two neighbouring token ends lies just one overlap of a first and a second token."""
        ends_a, ends_b = (np.cumsum(sizes[ids]) for ids, sizes in zip((tokens.a, tokens.b), self.sizes))
        is_end = np.zeros((2, ends_a[-1] + 1 if len(ends_a) else 1), bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        ends = np.flatnonzero(is_end.any(axis=0))
        in_a, in_b = is_end[:, ends]
        at_a, at_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        shared = np.flatnonzero(in_a & in_b)
        links = np.searchsorted(ends, np.concatenate([[0], ends_a])[np.cumsum(tokens.n_a)], "right")
        return Aligned(
            tokens, np.searchsorted(shared, links), np.concatenate([[0], links]),
            tokens.a[at_a] * self.width + tokens.b[at_b], at_a[shared] + 1, at_b[shared] + 1,
        )

    def _same(self, texts: list[str], a: list[list[int]], b: list[list[int]]) -> np.ndarray:
        """Whether the tokens of each text are its bytes."""
        full = pa.array([b" " + text.encode() for text in texts], pa.binary())
        same = np.ones(len(texts), bool)
        for ids, of in ((a, self.first_bytes), (b, self.second_bytes)):
            tokens = of.take(pa.array(np.array(list(chain.from_iterable(ids)), np.int64)))
            written = pc.binary_join(_lists(np.cumsum(list(map(len, ids))), tokens), b"")
            same &= pc.equal(written, full).to_numpy(False)
        return same


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """One aligner per worker process and pair of files."""
    return Aligner(first, second)


def _linked_pairs(aligned: Aligned, sequence: np.ndarray, doc: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a block in order, and how many of its documents hold each."""
    keys = distinct(doc * np.int64(len(aligned.same)) + sequence)
    doc, stretch = np.divmod(keys, max(1, len(aligned.same)))
    doc, stretch = doc[good[doc]], stretch[good[doc]]
    starts, lengths = aligned.links[stretch], np.diff(aligned.links)[stretch]
    held = distinct(aligned.pairs[ragged(starts, lengths)] * len(good) + np.repeat(doc, lengths)) // max(1, len(good))
    starts = np.flatnonzero(np.diff(held, prepend=-1))
    return held[starts], np.diff(starts, append=len(held))


def _first_pass(first: str, second: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(first, second)
        for number, block in enumerate(text_blocks(batches, BLOCK)):
            texts = block["text"].combine_chunks()
            stretches = Stretches.of(texts, both.local)
            lengths, sequence = stretches.lengths, stretches.sequence
            doc = np.repeat(np.arange(len(lengths)), lengths)
            tokens = both.encode(stretches)
            aligned = both.align(tokens)
            good = np.bincount(doc, ~aligned.same[sequence], len(lengths)) == 0
            pairs, docs = _linked_pairs(aligned, sequence, doc, good)
            shard = pairs // both.width % SHARDS
            pieces = [
                {"shard": int(s), "pairs": pairs[shard == s], "docs": docs[shard == s]} for s in np.unique(shard)
            ]
            yield pa.RecordBatch.from_pylist([{
                "block": TaskContext.get().partitionId() << 32 | number,
                "doc_ids": block["doc_id"].to_pylist(), "lengths": lengths,
                "sequence": sequence.astype("<u4").tobytes(), **tokens.packed(), "pieces": pieces,
            }], schema=_arrow_blocks())

    return run


def _arrow_blocks() -> pa.Schema:
    longs = pa.list_(pa.int64())
    piece = pa.struct([("shard", pa.int32()), ("pairs", longs), ("docs", longs)])
    return pa.schema([
        ("block", pa.int64()), ("doc_ids", longs), ("lengths", pa.list_(pa.int32())), ("sequence", pa.binary()),
        *((name, pa.binary()) for name in ("n_a", "n_b", "a", "b")), ("pieces", pa.list_(piece)),
    ])


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _hashed(keys: pa.Table) -> pa.Table:
    """A shard's hash function, and its keys in the order of their places."""
    pairs = keys["pair"].to_numpy()
    function = PerfectHash.over(pairs)
    placed = np.empty_like(pairs)
    placed[function.places(pairs)] = pairs
    return pa.table({
        "shard": keys["shard"][:1], "function": [function.to_bytes()], "keys": pa.array([placed], pa.list_(pa.int64())),
    })


def _counted(pieces: pa.Table, functions: pa.Table) -> pa.Table:
    """The documents of a lane's blocks for every place of the shard."""
    function, size = PerfectHash.from_bytes(functions["function"][0].as_py()), functions["size"][0].as_py()
    counts = np.zeros(size, np.int64)
    np.add.at(counts, function.places(_flat(pieces["pairs"])), _flat(pieces["docs"]))
    return pa.table({
        "shard": functions["shard"], "lane": functions["lane"], "counts": pa.array([counts], pa.list_(pa.int64())),
    })


def _added(vectors: pa.Table) -> pa.Table:
    total = _flat(vectors["counts"]).reshape(len(vectors), -1).sum(axis=0)
    return pa.table({
        "shard": vectors["shard"][:1], "lane": vectors["lane"][:1], "counts": pa.array([total], pa.list_(pa.int64())),
    })


def _looked_up(width: int):
    def run(pieces: pa.Table, shard: pa.Table) -> pa.Table:
        function = PerfectHash.from_bytes(shard["function"][0].as_py())
        keys, counts = _flat(shard["keys"]), _flat(shard["counts"])
        first, row = np.unique(keys // width, return_inverse=True)
        most = np.zeros(len(first), np.int64)
        np.maximum.at(most, row, counts)
        asked = _flat(pieces["pairs"])
        places = function.places(asked)
        if not np.array_equal(keys[places], asked):
            raise ValueError("a pair of the second pass was not in the first")
        ends = np.cumsum([0, *pc.list_value_length(pieces["pairs"]).to_pylist()])
        split = lambda values, kind: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
        return pa.table({
            "block": pieces["block"], "pairs": pieces["pairs"], "counts": split(counts[places], pa.int64()),
            "highest": split((counts == most[row])[places], pa.bool_()),
        })

    return run


def _second_pass(first: str, second: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(first, second)
        for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            tokens = Tokens.unpacked(**{name: block[name][0].as_py() for name in ("n_a", "n_b", "a", "b")})
            aligned = both.align(tokens)
            # The looked-up lists of all shards: pairs, counts and whether each count is its first id's highest.
            found = block["found"][0].values if block["found"][0].is_valid else None
            table = [found.field(i).flatten().to_numpy(zero_copy_only=False) for i in range(3)] if found else [np.zeros(0, np.int64)] * 3
            order = np.argsort(table[0])
            lengths = block["lengths"][0].values.to_numpy()
            sequence = np.frombuffer(block["sequence"][0].as_py(), "<u4").astype(np.int64)
            ends = np.cumsum(lengths)
            summed = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[sequence])])[ends], prepend=0)
            good = (summed(~aligned.same) == 0) & (lengths > 0)
            used = np.zeros(len(aligned.same), bool)
            used[sequence[np.repeat(good, lengths)]] = True
            looked_up = np.repeat(used, np.diff(aligned.links))  # pairs of documents without tokens were never counted
            at = order[np.searchsorted(table[0], aligned.pairs[looked_up], sorter=order)]
            counts, highest = (np.zeros(len(aligned.pairs), np.int64) for _ in range(2))
            counts[looked_up], highest[looked_up] = table[1][at], table[2][at]
            by_stretch = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[aligned.links])
            sums = [tokens.n_a, tokens.n_b, np.diff(aligned.groups_to, prepend=0), np.diff(aligned.links), by_stretch(highest), by_stretch(counts)]
            written = aligned.groups().take(pa.array(sequence[np.repeat(good, lengths)]))
            groups = pc.binary_join(_lists(np.cumsum(lengths * good), written), ";")
            yield pa.RecordBatch.from_arrays(
                [block["doc_ids"][0].values, *[pa.array(np.where(good, summed(s), 0)) for s in sums], groups],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )

    return run


def align_tokens(docs: DataFrame, first: str, second: str, root: str | None = None) -> DataFrame:
    """Per document its tokens by both tokenizers, their groups and links, and how common the links are.

    `first` is a byte-level BPE file, `second` a sentencepiece model that adds a
    space before a text; the first gets the text with that space. `groups` lists
    the smallest runs of tokens with common ends: first ids, `|`, second ids,
    joined by `;`. A link's count is the number of documents with that pair of
    ids linked; n_best counts the links whose count is the highest of any pair
    with the same first id. Null and empty texts, and texts that a tokenizer
    does not keep byte for byte, have no tokens: zeros and empty groups.
    Repeated rows count each, null doc_ids stay, other columns are ignored.
    """
    narrow = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    blocks = materialize(narrow.mapInArrow(_first_pass(first, second), _BLOCKS), root, _STORED)
    count = blocks.count()
    lanes = -(-count // LANE) or 1
    pieces = blocks.select(
        "block", F.pmod(F.xxhash64("block"), F.lit(lanes)).alias("lane"), F.inline("pieces")
    )
    distinct = pieces.select("shard", F.explode("pairs").alias("pair")).distinct()
    functions = materialize(
        distinct.groupBy("shard").applyInArrow(_hashed, "shard int, function binary, keys array<bigint>"), root
    )
    by_lane = F.explode(F.expr(f"sequence(0L, {lanes - 1}L)")).alias("lane")
    sized = functions.select("shard", "function", F.size("keys").alias("size"), by_lane)
    counts = pieces.groupBy("shard", "lane").cogroup(sized.groupBy("shard", "lane")).applyInArrow(_counted, _COUNTS)
    while lanes > 1:
        lanes = -(-lanes // FAN)
        grouped = counts.withColumn("lane", F.floor(F.col("lane") / FAN))
        counts = grouped.groupBy("shard", "lane").applyInArrow(_added, _COUNTS)
    width = aligner(first, second).width
    tables = functions.join(counts.select("shard", "counts"), "shard").select("*", by_lane)
    found = (
        pieces.groupBy("shard", "lane").cogroup(tables.groupBy("shard", "lane")).applyInArrow(_looked_up(width), _FOUND)
        .groupBy("block").agg(F.collect_list(F.struct("pairs", "counts", "highest")).alias("found"))
    )
    return (
        blocks.drop("pieces").repartition(-(-count // BLOCKS_PER_TASK) or 1, "block").join(found.hint("shuffle_hash"), "block", "left")
        .mapInArrow(_second_pass(first, second), _RESULT)
    )
