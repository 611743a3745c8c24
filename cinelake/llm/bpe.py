"""Byte-pair encoding of a corpus through an index of pairs, and decoding.

Texts of a partition are encoded together, and their new words some thousands at
a time. Every adjacent pair of symbols that can merge is entered in an index with
all its places. The pairs are then merged in ascending order of rank, each at all
its places at once, and the pairs that arise beside a merged one are entered in
turn. Words that repeat are entered once. The `tokenizers` library normalises
texts and splits them into words; words of plain letters are told without it
where it leaves them whole.
"""

from __future__ import annotations

import gc
import heapq
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.blocks import ragged, text_blocks

BLOCK = 1 << 20  # bytes of text that are encoded together
DECODED = 256  # rows that are decoded together
SPACES = " \n\t\r"
REMEMBERED = 300_000  # stretches of text, and words, whose ids a worker keeps for later blocks
MERGED = 2000  # new words that are merged together; their index fits a processor's cache


@contextmanager
def _without_cycle_search() -> Iterator[None]:
    """Keeps Python from looking for cycles in the many small tuples made meanwhile, which have none."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


class PairEncoder:
    """Gives the ids that the `tokenizers` library gives for a BPE tokenizer file, without added special tokens."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model, added = spec["model"], spec["added_tokens"]
        other = [k for k in ("dropout", "ignore_merges", "byte_fallback", "continuing_subword_prefix", "unk_token") if model.get(k)]
        other += [t["content"] for t in added if t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"]]
        if model.get("type") != "BPE" or other:
            raise ValueError(f"{path} needs more than plain byte-pair merges: {other or model.get('type')}")
        self.library = Tokenizer.from_file(path)
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocab = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in pairs]
        # For every symbol, the ranks at which it merges with the symbol before it and with the one after it.
        self.with_before: dict[int, dict[int, int]] = {}
        self.with_after: dict[int, dict[int, int]] = {}
        for rank, (a, b, _) in enumerate(self.merges):
            self.with_before.setdefault(b, {})[a] = rank
            self.with_after.setdefault(a, {})[b] = rank
        self.width = max(self.vocab.values()) + 1
        keys = np.array([a * self.width + b for a, b, _ in self.merges] or [-1], np.int64)
        self.key_ranks = np.argsort(keys)
        self.keys = keys[self.key_ranks]
        self.special = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        # Where spaces only part words, the stretches between them can be looked up one by one.
        self.parts_at_spaces = (
            self.words(" a  b.\n\tc\r ") == self.words("a") + self.words("b.") + self.words("c")
            and not any(set(content) & set(SPACES) for content in self.special)
        )
        # Words of plain letters, and marks that part from a word before them, are told without the library.
        self.lowers = self.parts_at_spaces and self.words(ascii_letters) == [ascii_letters.lower()]
        self.marks = frozenset(
            m for m in punctuation if self.lowers and self.words(ascii_letters + m) == [ascii_letters.lower(), m]
        )
        self.known: dict[str, tuple[int, ...]] = {content: (i,) for content, i in self.special.items()}
        self._forget()

    def _forget(self) -> None:
        """Drop all stretches, and words once they are many, as later stretches have many of the same words."""
        if len(self.known) > REMEMBERED:
            self.known = {content: (i,) for content, i in self.special.items()}
        self.number: dict[str, int] = {}
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _stretches(self, text: str) -> list[str]:
        if not self.parts_at_spaces:
            return [text]
        for space in SPACES[1:]:
            text = text.replace(space, " ")
        return [stretch for stretch in text.split(" ") if stretch]

    def words(self, text: str) -> list[str]:
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)] if self.library.pre_tokenizer else [text]

    def words_of_each(self, stretches: list[str]) -> list[list[str]]:
        """The words of every stretch. The library splits those that are more than letters and a mark after them."""
        if not self.lowers:
            return self._split(stretches)
        found: list[list[str] | None] = []
        for stretch in stretches:
            if not stretch.isascii():
                found.append(None)
            elif stretch.isalpha():
                found.append([stretch.lower()])
            elif stretch[-1:] in self.marks and stretch[:-1].isalpha():
                found.append([stretch[:-1].lower(), stretch[-1]])
            else:
                found.append(None)
        others = iter(self._split([stretch for stretch, words in zip(stretches, found) if words is None]))
        return [next(others) if words is None else words for words in found]

    def _split(self, stretches: list[str]) -> list[list[str]]:
        """The words of every stretch by the library, in one go where the joined stretches stay apart."""
        joined = " ".join(stretches)
        if self.library.normalizer:
            joined = self.library.normalizer.normalize_str(joined)
        lengths = list(map(len, joined.split(" ")))
        if not stretches or not self.parts_at_spaces or len(lengths) != len(stretches):
            return [self.words(stretch) for stretch in stretches]
        found: list[list[str]] = [[] for _ in stretches]
        place, end = 0, lengths[0]
        for word, (start, _) in self.library.pre_tokenizer.pre_tokenize_str(joined):
            while start > end:
                place += 1
                end += 1 + lengths[place]
            found[place].append(word)
        return found

    def _places(self, symbols: list[int | None]) -> dict[int, list[int]]:
        """The index: for the rank of every pair that can merge, all places of the pair."""
        ids = np.array([-1 if s is None else s for s in symbols], np.int64)
        keys = ids[:-1] * self.width + ids[1:]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        place = np.flatnonzero((self.keys[found] == keys) & (ids[:-1] >= 0) & (ids[1:] >= 0))
        rank = self.key_ranks[found[place]]
        order = np.argsort(rank, kind="stable")
        ranks, starts = np.unique(rank[order], return_index=True)
        place, ends = place[order].tolist(), [*starts[1:].tolist(), len(order)]
        return {r: place[i:j] for r, i, j in zip(ranks.tolist(), starts.tolist(), ends)}

    def merged(self, words: list[str]) -> list[tuple[int, ...]]:
        """The ids of every word, by merging pairs at all their places in all words."""
        symbols, starts = [-1], []
        for word in words:
            starts.append(len(symbols))
            symbols += map(self.vocab.get, [*word[:-1], word[-1:] + self.suffix])
            symbols.append(-1)  # nothing merges across the ends of words
        numbers = list(range(-1, len(symbols) + 1))
        before, after = numbers[:-2], numbers[2:]
        places = self._places(symbols)
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            found = places.pop(rank)
            rank_with_before = self.with_before.get(merged, {}).get
            rank_with_after = self.with_after.get(merged, {}).get
            for place in sorted(found) if left == right else found:  # only equal symbols can overlap
                other = after[place]
                if symbols[place] != left or symbols[other] != right:
                    continue  # an earlier merge took one of the two
                symbols[place], symbols[other] = merged, None
                previous, beyond = before[place], after[other]
                after[place], before[beyond] = beyond, place
                if (rank := rank_with_before(symbols[previous])) is not None:
                    if rank in places:
                        places[rank].append(previous)
                    else:
                        places[rank] = [previous]
                        heapq.heappush(active, rank)
                if (rank := rank_with_after(symbols[beyond])) is not None:
                    if rank in places:
                        places[rank].append(place)
                    else:
                        places[rank] = [place]
                        heapq.heappush(active, rank)
        ends = [*starts[1:], len(symbols)]
        # Symbols that the vocabulary lacks are left out, as the library does without an unknown token.
        return [tuple([s for s in symbols[a:b - 1] if s is not None]) for a, b in zip(starts, ends)]

    def _learn(self, stretches: list[str]) -> None:
        """Encode stretches of text that are not known yet."""
        special = self.specials and any(content in " ".join(stretches) for content in self.special)
        words = self._with_specials(stretches) if special else self.words_of_each(stretches)
        new_words = list(set(chain.from_iterable(words)).difference(self.known))
        for i in range(0, len(new_words), MERGED):
            self.known.update(zip(new_words[i:i + MERGED], self.merged(new_words[i:i + MERGED])))
        new = [self.known[w[0]] if len(w) == 1 else tuple(chain.from_iterable(map(self.known.__getitem__, w))) for w in words]
        self.ids = np.concatenate([self.ids, np.array(list(chain.from_iterable(new)), np.int32)])
        self.lengths = np.concatenate([self.lengths, np.array(list(map(len, new)), np.int64)])
        self.number.update(zip(stretches, range(len(self.number), len(self.number) + len(stretches))))

    def _with_specials(self, stretches: list[str]) -> list[list[str]]:
        """The words of every stretch; special tokens stand among them as they are."""
        return [
            [w for part in self.specials.split(s) if part for w in ([part] if part in self.special else self.words(part))]
            for s in stretches
        ]

    @_without_cycle_search()
    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each has."""
        if len(self.number) > REMEMBERED or len(self.ids) > 8 * REMEMBERED:
            self._forget()
        split = [self._stretches(text or "") for text in texts]
        stretches = list(chain.from_iterable(split))
        self._learn(list(set(stretches).difference(self.number)))
        numbers = np.fromiter(map(self.number.__getitem__, stretches), np.int64, len(stretches))
        starts, lengths = np.cumsum(self.lengths) - self.lengths, self.lengths[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([len(text) for text in split], dtype=np.int64)]
        return self.ids[ragged(starts[numbers], lengths)], np.diff(ends, prepend=0)


@lru_cache(maxsize=2)
def pair_encoder(path: str) -> PairEncoder:
    """One encoder per worker process and file."""
    return PairEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (array<int>) of every whole text, as the tokenizer file's library encodes it.

    A special token's string inside a text becomes that token. Null and empty
    texts have no ids. Repeated rows and null doc_ids stay as they are; other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = pair_encoder(tokenizer).encode
        for block in text_blocks(batches, BLOCK):
            ids, lengths = encode(block["text"].to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([block["doc_id"].combine_chunks(), lists], ["doc_id", "ids"])

    narrow = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return narrow.mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and the text that the ids decode to, special tokens included.

    Ids that the tokenizer lacks are left out. Null ids decode to empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(tokenizer)
        vocab = library.get_vocab(with_added_tokens=True)
        token = np.full(max(vocab.values()) + 1, None, object)
        token[list(vocab.values())] = list(vocab)
        join = library.decoder.decode if library.decoder else " ".join
        del library, vocab
        for batch in (whole.slice(i, DECODED) for whole in batches for i in range(0, len(whole), DECODED)):
            texts = []
            for row in batch["ids"]:
                ids = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
                tokens = token[ids[(ids >= 0) & (ids < len(token))]].tolist()
                texts.append(join([t for t in tokens if t is not None]))
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
