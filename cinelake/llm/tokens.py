"""Token ids of whole texts from a tokenizer file.

Every Python worker reads the file, so its path must be readable on all
executors; `TOKENIZER_DIR` names the usual folder.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# How byte-level tokenizers split a text before encoding: contractions, letters,
# digits and other marks, each with the space before it, then white space.
BYTE_LEVEL_SPLIT = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

# Byte-level vocabularies spell every byte as a printable character: printable
# Latin-1 as itself, the other bytes in order from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {
    chr(0x100 + place): b for place, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}


def tokenizer_path(path: str | None = None, name: str = DEFAULT_TOKENIZER) -> str:
    """The given file, or the named tokenizer in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_digest(path: str) -> str:
    """SHA-256 of the tokenizer file, which tells versions apart."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def _as_ranks(spec: dict):
    """The same encoder over a rank table, or None if the file is more than plain byte-level BPE.

    It gives the ids that the `tokenizers` library gives, in about a fifth of the time.
    """
    import tiktoken

    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = (
        model.get("type", "BPE") == "BPE"
        and not any(model.get(k) for k in ("dropout", "ignore_merges", "byte_fallback"))
        and not any(model.get(k) for k in ("continuing_subword_prefix", "end_of_word_suffix"))
        and spec.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    )
    vocab = {word: i for word, i in model["vocab"].items() if word not in special}
    if not plain or any(c not in _BYTE_OF for word in vocab for c in word):
        return None
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        return None
    ranks = {bytes(_BYTE_OF[c] for c in word): i for word, i in vocab.items()}
    return tiktoken.Encoding(
        "byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special
    )


class TokenEncoder:
    """Encodes whole texts as the `tokenizers` library does with add_special_tokens=False.

    A special token's string inside a text becomes that token, which is the
    library's default. Nothing is truncated or padded.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self.ranks = _as_ranks(json.loads(Path(path).read_text(encoding="utf-8")))

    @cached_property
    def library(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str | None) -> np.ndarray:
        """Ids as unsigned 32-bit integers; none for null and for empty text."""
        if not text:
            return np.zeros(0, dtype=np.uint32)
        if self.ranks is not None:
            try:
                return self.ranks.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                pass  # white space for about a million characters is more than its splitter can hold
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per worker process and file."""
    return TokenEncoder(path)
