"""Report dates as data.

Every date-dependent step reads the ``report_date`` column of its rows. A
daily run stamps one literal date, which Catalyst folds so filters still reach
the Parquet scan. A backfill stamps each row with every listed date through a
generator (``explode``), so all dates run as one job with shared scans and no
driver-side loop.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_DATE = "report_date"


def report_dates(dates: _dt.date | str | Iterable[_dt.date | str]) -> tuple[_dt.date, ...]:
    """Normalise one date or several to a sorted tuple of distinct dates."""
    if isinstance(dates, (str, _dt.date)):
        dates = [dates]
    out = {(_dt.date.fromisoformat(d) if isinstance(d, str) else d) for d in dates}
    if not out:
        raise ValueError("at least one report date is required")
    return tuple(sorted(out))


def month_starts(dates: Sequence[_dt.date]) -> tuple[_dt.date, ...]:
    return tuple(sorted({d.replace(day=1) for d in dates}))


def hashed_if_many(right: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """The right side of a left join with rows that are stamped with ``dates``.

    With several dates, those rows are many times as many as the contracts. A hash join
    lets them pass where they are, while a sort-merge join would sort all of them.
    """
    return right if len(dates) == 1 else right.hint("shuffle_hash")


def on_report_date(right: DataFrame) -> tuple[DataFrame, Column]:
    """The right side of a join by contract and report date, renamed, and the join's condition.

    The dates are compared as a range, so that the contract alone is the join's key: rows
    that are dealt out by contract stay where they are.
    """
    renamed = right.withColumnsRenamed({"contract_id": "_listed_id", REPORT_DATE: "_listed_date"})
    same_date = F.col(REPORT_DATE).between(F.col("_listed_date"), F.col("_listed_date"))
    return renamed, (F.col("contract_id") == F.col("_listed_id")) & same_date


def stamp(
    df: DataFrame,
    dates: Sequence[_dt.date],
    keep: Callable[[Column], Column] | None = None,
    name: str = REPORT_DATE,
) -> DataFrame:
    """Give each row the column ``name`` once per date for which ``keep`` holds.

    ``keep`` receives the date as a Column and may refer to the row's columns.
    """
    if len(dates) == 1:
        d = F.lit(dates[0])
        kept = df if keep is None else df.where(keep(d))
        return kept.withColumn(name, d)
    choices = F.array(*[F.lit(d) for d in dates])
    if keep is not None:
        choices = F.filter(choices, keep)
    return df.withColumn(name, F.explode(choices))
