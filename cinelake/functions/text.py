"""Text column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what Java's String.trim removes (spaces, tabs, line breaks).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# What JavaScript's trim removes: the Unicode White_Space characters (tab, line
# feed, vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space mark, en quad through hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space) and the byte-order mark.
UNICODE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# A search token: a maximal run of letters, digits and underscores, three or more long.
_TOKEN = r"[\p{L}\p{Nd}_]{3,}"

# Separators of keyword and genre pieces.
_PIECE_SEPARATORS = r"[,|/]"


def trim_space(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def trim_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col, F.lit(UNICODE_SPACE))


def search_tokens(col: Column) -> Column:
    """Lower-cased search tokens of a text, as an array (empty for null text)."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(col), F.lit(_TOKEN), 0), F.array().cast("array<string>")
    )


def split_pieces(col: Column) -> Column:
    """Split on ',', '|' or '/', trim each piece and drop empty ones; order and repeats kept."""
    parts = F.transform(F.split(col, _PIECE_SEPARATORS), trim_space)
    return F.filter(parts, lambda p: p != F.lit(""))


def leading_year(col: Column) -> Column:
    """The first four characters of the trimmed text as an integer, when they are four digits."""
    head = F.substring(trim_space(col), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))
