"""Text predicates and normal forms used by the rules.

Spark's ``trim`` strips only the ASCII space (U+0020), which is exactly the
trimming the report's keys need: a no-break space in a pool label survives.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_trim(c: Column) -> Column:
    """Leading and trailing ASCII spaces removed; other whitespace kept."""
    return F.trim(c)


def normalize_text(c: Column) -> dict[str, Column]:
    """Upper-cased, lower-cased and trimmed forms of a text column."""
    return {"upper": F.upper(c), "lower": F.lower(c), "trimmed": ascii_trim(c)}


def contains_text(c: Column, phrase: str) -> Column:
    """Case-insensitive plain substring test; a null value is no match."""
    return F.coalesce(F.lower(c).contains(phrase.lower()), F.lit(False))


def in_list(c: Column, values: Iterable[str]) -> Column:
    """Exact membership in a literal list; a null value is no match."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def equals_lower(c: Column, value: str) -> Column:
    """Lower-cased, untrimmed equality; a null value is no match."""
    return F.coalesce(F.lower(c) == value, F.lit(False))


def non_empty(c: Column) -> Column:
    """True for text that is neither null nor empty."""
    return F.coalesce(c != "", F.lit(False))
