"""Column expressions shared by the operators: rounding, finiteness and text rules."""

from cinelake.functions.numeric import finite_or_zero, half_up, is_finite, jround, pages
from cinelake.functions.text import (
    leading_year,
    search_tokens,
    split_pieces,
    trim_space,
    trim_unicode_space,
)

__all__ = [
    "finite_or_zero",
    "half_up",
    "is_finite",
    "jround",
    "leading_year",
    "pages",
    "search_tokens",
    "split_pieces",
    "trim_space",
    "trim_unicode_space",
]
