"""Date rules of the report.

The report date is always passed as a Column. A single run passes a literal,
which Catalyst folds into constants and pushes into scans; a backfill passes
the ``report_date`` column of exploded rows, so every date is computed in one
job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanroll import config
from loanroll.functions.text import ascii_trim

_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_SLASHED = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_SERIAL = r"^[0-9]+(\.[0-9]+)?\z"


def as_date(value: _dt.date | str | Column) -> Column:
    """A report date given as a date, ISO text or Column, as a date Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def days_remaining_in_month(d: Column) -> Column:
    """Days from ``d`` to its month's last day, not counting ``d``."""
    return F.datediff(F.last_day(d), d)


def as_of_date(report_date: Column) -> Column:
    """The day before the report date."""
    return F.date_sub(report_date, 1)


def month_window(report_date: Column) -> tuple[Column, Column]:
    """Correction window: first of the month to the next month end after the date.

    On a month's last day the window runs to the end of the following month.
    """
    return F.trunc(report_date, "month"), F.last_day(F.date_add(report_date, 1))


def in_month_window(d: Column, report_date: Column) -> Column:
    """True when ``d`` lies in the report date's window, both ends inclusive."""
    start, end = month_window(report_date)
    return F.coalesce(d.between(start, end), F.lit(False))


def is_31_day_month(report_date: Column) -> Column:
    return F.dayofmonth(F.last_day(report_date)) == 31


def date_parts(d: Column) -> tuple[Column, Column]:
    return F.year(d), F.month(d)


def parse_date(c: Column) -> Column:
    """Text date read as yyyy-MM-dd, else M/d/yyyy, else d/M/yyyy; else null.

    Day and month may have one or two digits. Text is trimmed of ASCII spaces.
    """
    t = ascii_trim(c)
    iso = F.when(t.rlike(_ISO), F.try_to_date(t, "yyyy-M-d"))
    slashed = t.rlike(_SLASHED)
    month_first = F.when(slashed, F.try_to_date(t, "M/d/yyyy"))
    day_first = F.when(slashed, F.try_to_date(t, "d/M/yyyy"))
    return F.coalesce(iso, month_first, day_first)


def serial_to_date(c: Column) -> Column:
    """Whole days after the spreadsheet epoch (1899-12-30); fraction dropped."""
    days = F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("int")
    return F.when(days <= config.MAX_SERIAL_DAY, F.date_add(F.lit(config.SERIAL_EPOCH), days))


def convert_to_date(c: Column) -> Column:
    """Raw date cell as a date: a serial number, else text as in ``parse_date``.

    '45467' and '45467.9' give 2024-06-24, '0' gives 1899-12-30; empty or
    unreadable text such as 'NA' gives null.
    """
    t = ascii_trim(c.cast("string"))
    return F.when(t.rlike(_SERIAL), serial_to_date(t)).otherwise(parse_date(t))
