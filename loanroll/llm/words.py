"""Words of a text as native column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def _column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def lower_ascii(text: Column | str) -> Column:
    """The text with A to Z in lower case and all other characters as they are."""
    return F.translate(_column(text), string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column | str) -> Column:
    """The text's words in order; none for a null text."""
    spaced = F.translate(F.coalesce(_column(text), F.lit("")), SPACES, " " * len(SPACES))
    return F.array_remove(F.split(spaced, " "), "")


def count_words(text: Column | str) -> Column:
    """The number of words; 0 for a null text."""
    return F.regexp_count(F.coalesce(_column(text), F.lit("")), F.lit(WORD)).cast("long")
