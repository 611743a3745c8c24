"""Ranked search against scores computed for every document, and encoding against the tokenizer's library."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from string import punctuation

import pytest
from tokenizers import Tokenizer

from cinelake.llm import bpe, lexical

DOCS = "doc_id bigint, text string, score string"


def terms(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items, k):
    docs = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n, length = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in docs:
            m = 25 + 75 * sum(c.values()) * n // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text) if t in c
            )
            scored.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block, queries, first_read", [(8 << 20, 1024, 64), (2000, 2, 1)])
def test_search_equals_scoring_every_document(spark, monkeypatch, block, queries, first_read):
    monkeypatch.setattr(lexical, "BLOCK", block)
    monkeypatch.setattr(lexical, "QUERIES", queries)
    monkeypatch.setattr(lexical, "FIRST_READ", first_read)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "x-y", "Don't", "中文"]
    made = lambda n: " ".join(rng.choice(vocabulary[: rng.randint(1, 44)]) for _ in range(n))
    docs = [(i * 7 % 401, made(rng.randint(0, 60))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)]  # ties beyond the list's end
    docs += [(2000, None), (2001, ""), (2002, " .,"), (2003, "w1 " * 5000), (None, "w1 w2")]
    items = [(i, made(12)) for i in range(6)] + [(6, docs[5][1]), (7, None), (8, "nowhere"), (9, "w1 w1 w2"), (None, "w1")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], DOCS).repartition(3)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    got = lexical.ranked_search(lexical.build_index(table), asked, k=10)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, [i for i in items if i[0] is not None], 10)


def test_terms_are_counted_in_one_pass_as_the_index_splits_them(spark):
    texts = [f"a{chr(c)}b" for c in [*range(1, 0x250), 0x2028, 0x4E2D, 0xFFFD, 0x1F642]] + [None, "", " -. "]
    totals = lexical._totals(spark.createDataFrame([(t,) for t in texts], "text string"))
    sizes = [len(lexical.terms(t)) for t in texts]
    assert tuple(totals.first()) == (sum(n > 0 for n in sizes), sum(sizes))
    assert totals._jdf.queryExecution().executedPlan().toString().count("regexp_extract_all") == 1


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "some words", "")], DOCS)
    items = spark.createDataFrame([(1, "some words")], "item_id bigint, text string")
    assert lexical.ranked_search(lexical.build_index(docs.limit(0)), items).count() == 0
    assert lexical.ranked_search(lexical.build_index(docs), items.limit(0)).count() == 0


# Made up for the tests: special tokens inside text, odd capitals and spaces, marks beside spaces.
ODD = [
    "a<|endoftext|>b <|startoftext|>", "", " ", None, "ΑΣ Σ ΣΑΣ", "İ ı \x1c x\x85y", "don't 's aaaaaaaaa", "中文字符 🙂🙂",
    "é ́x", "\t\n", "word " * 5000, "x" * 3000,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_and_decoding_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, rng = Tokenizer.from_file(path), random.Random(5)
    ranges = [(32, 127), (0xA0, 0x600), (0x3000, 0xA000), (0x1F300, 0x1F700)]
    made = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(80)) for _ in range(60)]
    rows = [*enumerate([*ODD, *made]), (None, "no id"), (0, ODD[0])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], DOCS).repartition(3)
    got = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert bpe.encode_texts(docs.limit(0), path).count() == 0


def test_plain_words_are_told_without_the_library(monkeypatch):
    encoder = bpe.PairEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    mixed = ["Word", "I", "it's", "'Tis", "x1", "2nd", "a-B", "É", "end...", ".", "Σ,", *("Word" + m for m in punctuation), *(m + "s" for m in punctuation)]
    assert encoder.words_of_each(mixed) == [encoder.words(s) for s in mixed]
    asked = []
    monkeypatch.setattr(encoder, "_split", lambda stretches: asked.extend(stretches) or [["other"] for _ in stretches])
    assert encoder.words_of_each(["Word", "it's", "End."]) == [["word"], ["other"], ["end", "."]]
    assert asked == ["it's"]


def test_unsupported_tokenizers_are_refused(tmp_path):
    file = tmp_path / "words.json"
    file.write_text('{"model": {"type": "WordLevel", "vocab": {}}, "added_tokens": []}')
    with pytest.raises(ValueError, match="byte-pair"):
        bpe.PairEncoder(str(file))
