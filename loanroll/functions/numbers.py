"""Numeric text readers.

Hand-kept sheets carry amounts and day counts as text. These readers accept
only well-formed decimal numbers and give null otherwise, so a typo never
aborts a job and never turns into a silent zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from loanroll.functions.text import ascii_trim

MONEY = DecimalType(18, 2)

# A decimal number with an optional sign and an optional fraction.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_decimal_text(c: Column) -> Column:
    return F.coalesce(c.rlike(_DECIMAL_TEXT), F.lit(False))


def to_number(c: Column) -> Column:
    """Amount text as money: commas dropped, spaces trimmed, half-up to cents.

    '1,234.50' gives 1234.50; empty or non-numeric text gives null.
    """
    text = ascii_trim(F.regexp_replace(c, ",", ""))
    return F.when(is_decimal_text(text), text.try_cast(MONEY))


def to_int(c: Column) -> Column:
    """Numeric text truncated toward zero to an integer, or null.

    '45467.5' gives 45467 and '-2.7' gives -2. Only the integer digits are
    read, so no floating-point rounding can move the result.
    """
    text = ascii_trim(c)
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(is_decimal_text(text), whole.try_cast(IntegerType()))


def require_int(c: Column, name: str) -> Column:
    """Numeric text as an integer; fails the job on text that is not a number.

    Used where a silent null would change a business result, such as PAR late
    days, where a missing value would read as "not late".
    """
    value = to_int(c)
    return F.when(
        c.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{name} is not a number: "), c.cast("string"))),
    ).otherwise(value)
