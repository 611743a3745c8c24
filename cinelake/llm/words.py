"""Words of a text as column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def words(text: Column) -> Column:
    """The words in order; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), 0), F.array().cast("array<string>"))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its `count`-th word, with its own white space."""
    with_space = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), 0)
    return F.array_join(F.slice(with_space, F.lit(1), count.cast("int")), "")
