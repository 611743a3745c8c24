"""Passages that repeat across documents, removed by hashing lines and their sentences.

Each line is a paragraph of one or more sentences. Hashing sentences as well as
lines also finds a passage that stands in the middle of a paragraph. Sentences
too short to tell a passage by are hashed together with their neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.sources.lake import materialize

LEAST_WORDS = 6  # of what is hashed
PASSAGE_WORDS = 25  # of what is removed
_NO_ID = 2**62  # ranks from here on belong to rows without an id

# A sentence: up to a full stop, exclamation or question mark with space behind it, an ideographic one, or the line's end.
_UNIT = re.compile(r"[^\s].*?(?:[.!?]+(?=\s)|[。！？｡]+[”’」』）]*|$)", re.M)
_EDGES = " .,;:!?\"'()[]。！？｡，、：；“”‘’「」『』（）"
# Characters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_CHARACTERS = 2  # of these scripts that count as a word


def _length(sentence: str, words: list[str]) -> int:
    """Number of words, by characters where no spaces part them."""
    unspaced = 0 if sentence.isascii() else len(_UNSPACED.findall(sentence))
    return max(len(words), unspaced // _CHARACTERS)


def units(text: str, least_words: int = LEAST_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, digest) of every line and every sentence with at least `least_words` words.

    A shorter sentence counts together with as many of those behind it as are
    needed for that length, and likewise with those before it, also across line
    ends. So every passage of whole sentences that is long enough is covered by
    units within it, whatever stands beside it. Case, white space and marks
    around a sentence don't count for the digest.
    """
    found: list[tuple[int, int, list[str], int]] = []
    for match in _UNIT.finditer(text):
        if words := match[0].strip(_EDGES).lower().split():
            found.append((*match.span(), words, _length(match[0], words)))

    def unit(first: int, last: int) -> tuple[int, int, bytes]:
        words = found[first][2] if first == last else [w for s in found[first:last + 1] for w in s[2]]
        return found[first][0], found[last][1], xxhash.xxh3_128_digest(" ".join(words))

    line, line_end = 0, -1
    for i, (start, _, _, length) in enumerate(found):
        if start > line_end:
            line_end = text.find("\n", start) % (len(text) + 1)
            line = i
        if (i + 1 == len(found) or found[i + 1][0] > line_end) and i > line:
            if sum(s[3] for s in found[line:i + 1]) >= least_words:
                yield unit(line, i)
        if length >= least_words:
            yield unit(i, i)
            continue
        for step, stop in ((1, len(found)), (-1, -1)):
            total, other = length, i
            while total < least_words and other + step != stop:
                other += step
                total += found[other][3]
            if total >= least_words:
                yield unit(min(i, other), max(i, other))


def _digests(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = [], []
            for rank, text in zip(batch["rank"].to_pylist(), batch["text"]):
                own = {digest for _, _, digest in units(text.as_py(), least_words)}
                ids += [rank] * len(own)
                digests += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.binary())], ["rank", "digest"])

    return run


def without_repeats(
    text: str, elsewhere: dict[bytes, int | None], own: int | None, least_words: int = LEAST_WORDS, passage: int = PASSAGE_WORDS
) -> tuple[str, list[dict]]:
    """The text without passages that an earlier document (digest -> id) or the text itself had before.

    Repeats that stand side by side are one passage. It goes if it has at least
    `passage` words; a shorter one may well be chance, and stays. Also returns
    what was removed: start and end in the original text, and the document that
    keeps the passage. A removed passage takes the space behind it along.
    """
    passages, first_end = [], {}
    for start, end, digest in sorted(units(text, least_words), key=lambda unit: (unit[0], -unit[1])):
        # What overlaps its own first occurrence is no repeat of it.
        if digest in elsewhere or first_end.setdefault(digest, end) <= start:
            repeat = start, end, elsewhere.get(digest, own)
            if passages and not text[passages[-1][0]:start].strip():
                passages[-1] = max(passages[-1][0], end), [*passages[-1][1], repeat]
            else:
                passages.append((end, [repeat]))
    kept, removed, at = [], [], 0
    for stop, repeats in passages:
        whole = text[repeats[0][0]:stop]
        if _length(whole, whole.split()) < passage:
            continue
        for start, end, first in repeats:
            if end > at:
                start = max(start, at)
                kept.append(text[at:start])
                at = end + (text[end:end + 1].isspace())
                removed.append({"start": start, "end": end, "first_doc_id": first})
    return "".join([*kept, text[at:]]), removed


def _remove(least_words: int, passage: int, spans: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for doc_id, text, repeats in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "repeats"))):
                elsewhere = {r["digest"]: r["first_id"] if r["first_id"] < _NO_ID else None for r in repeats or []}
                text, found = without_repeats(text, elsewhere, doc_id, least_words, passage)
                texts.append(text)
                removed.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(removed, spans)], ["doc_id", "text", "removed"]
            )

    return run


def remove_repeated_passages(
    docs: DataFrame, least_words: int = LEAST_WORDS, passage: int = PASSAGE_WORDS, root: str | None = None
) -> DataFrame:
    """doc_id, text without repeats, and removed (start, end, first_doc_id) for every document.

    Of equal passages, the first one of the document with the smallest doc_id
    stays. Offsets are code points of the original text, end exclusive. Null text
    counts as empty. Rows without an id rank last, in the order of their digests.
    Rows with equal ids, or with no id and equal texts, count as one document.
    Other columns are ignored.
    """
    rank: Column = F.coalesce("doc_id", F.lit(_NO_ID) + F.pmod(F.xxhash64("text"), F.lit(_NO_ID)))
    texts = docs.select("doc_id", rank.alias("rank"), F.coalesce("text", F.lit("")).alias("text"))
    found = materialize(texts.select("rank", "text").mapInArrow(_digests(least_words), "rank bigint, digest binary"), root)
    # One partial row per task for each digest, however many documents share it.
    shared = found.groupBy("digest").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).filter("first < last")
    repeats = (
        found.join(shared.select("digest", "first"), "digest").filter("rank > first")
        .groupBy("rank").agg(F.collect_list(F.struct("digest", F.col("first").alias("first_id"))).alias("repeats"))
    )
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first_doc_id", pa.int64())]))
    return texts.join(repeats, "rank", "left").select("doc_id", "text", "repeats").mapInArrow(
        _remove(least_words, passage, spans),
        "doc_id bigint, text string, removed array<struct<start: bigint, end: bigint, first_doc_id: bigint>>",
    )
