"""Cash-in-hand and manual corrections, and newly bounced contracts.

Corrections apply in a fixed order: the day's cash-in-hand file, the CIH
label, in-window CIH removals, manual resolved/unresolved lists, then bounced
contracts the pooled report does not hold. Overlays replace a contract's
fields on a key match even with nulls, so they are written as
``when(matched, new).otherwise(old)``, never ``coalesce``.

Keys are compared exactly as written, except that the CIH file's ids are
upper-cased: ids with stray spaces or lower case in the hand-kept lists do not
match, which is the report's long-standing behaviour.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanroll import config
from loanroll.functions.dates import convert_to_date, in_month_window
from loanroll.functions.numbers import to_number
from loanroll.functions.text import equals_lower
from loanroll.operators.dating import REPORT_DATE, hashed_if_many, on_report_date, stamp


def prepare_cih(cih: DataFrame, report_date: Column) -> DataFrame:
    """The CIH file at the report's keys and types, stamped with the report date."""
    return cih.select(
        F.upper("contract_id").alias("contract_id"),
        "cih_flag",
        to_number(F.col("cih_amount")).alias("cih_amount"),
        report_date.alias("cih_date"),
    )


#: Optional column with a contract's cash-in-hand date as yesterday's report spells it.
DATE_AS_WRITTEN = "cih_date_as_written"


def _overlay(left: DataFrame, right: DataFrame, on: str | Column, fields: dict[str, Column]) -> DataFrame:
    """Left join ``right``; matched rows take ``fields`` from it, nulls included.

    A matched row gets a new date, so it loses the old one as written.
    """
    marker = "_overlay_hit"
    if DATE_AS_WRITTEN in left.columns:
        fields = fields | {DATE_AS_WRITTEN: F.lit(None)}
    joined = left.join(right.withColumn(marker, F.lit(True)), on, "left")
    hit = F.col(marker).isNotNull()
    return joined.withColumns(
        {name: F.when(hit, value).otherwise(F.col(name)) for name, value in fields.items()}
    ).drop(marker, "_listed_id", "_listed_date", *[f"_new_{n}" for n in fields])


def overlay_cih(contracts: DataFrame, cih: DataFrame) -> DataFrame:
    """Take flag, amount and the report date as CIH date from matching CIH rows.

    A contract listed twice in the file gives two rows.
    """
    right = cih.select(
        F.upper("contract_id").alias("contract_id"),
        F.col("cih_flag").alias("_new_cih_flag"),
        to_number(F.col("cih_amount")).alias("_new_cih_amount"),
    )
    return _overlay(
        contracts,
        right,
        "contract_id",
        {
            "cih_flag": F.col("_new_cih_flag"),
            "cih_amount": F.col("_new_cih_amount"),
            "cih_date": F.col(REPORT_DATE),
        },
    )


def mark_cih(contracts: DataFrame) -> DataFrame:
    """Label CIH where the contract is not resolved and its flag is 'yes' in any case."""
    resolved = equals_lower(F.col("cih_reso"), config.RESO.lower())
    holding = equals_lower(F.col("cih_flag"), config.CIH_YES)
    return contracts.withColumn(
        "cih_reso", F.when(~resolved & holding, F.lit(config.CIH)).otherwise(F.col("cih_reso"))
    )


def filter_month_window(df: DataFrame, date_column: str, report_date: Column) -> DataFrame:
    """Rows whose ``date_column`` (already a date) lies in the correction window."""
    return df.where(in_month_window(F.col(date_column), report_date))


def windowed_removals(cih_removal: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """CIH removals with parsed values, once per report date whose window holds them."""
    parsed = cih_removal.select(
        "contract_id",
        F.col("cih_flag").alias("_new_cih_flag"),
        to_number(F.col("cih_amount")).alias("_new_cih_amount"),
        convert_to_date(F.col("cih_date")).alias("_new_cih_date"),
    ).where(F.col("contract_id").isNotNull())
    return stamp(parsed, dates, keep=lambda rd: in_month_window(F.col("_new_cih_date"), rd))


def overlay_cih_removal(contracts: DataFrame, removals: DataFrame) -> DataFrame:
    """Take flag, amount and date from matching in-window removals; labels stay."""
    right, same = on_report_date(removals)
    return _overlay(
        contracts,
        right,
        same,
        {
            "cih_flag": F.col("_new_cih_flag"),
            "cih_amount": F.col("_new_cih_amount"),
            "cih_date": F.col("_new_cih_date"),
        },
    )


def manual_flags(
    manual_reso: DataFrame, manual_unreso: DataFrame, dates: Sequence[_dt.date]
) -> DataFrame:
    """One row per (contract, report date) listed in window on either manual list.

    Both lists are stacked and reduced by one grouped aggregate, so a contract
    listed many times still yields one row and never multiplies report rows.
    """

    def listed(df: DataFrame, reso: bool) -> DataFrame:
        return df.select(
            "contract_id",
            convert_to_date(F.col("override_date")).alias("_override_date"),
            F.lit(reso).alias("_reso"),
        ).where(F.col("contract_id").isNotNull())

    both = listed(manual_reso, True).unionByName(listed(manual_unreso, False))
    dated = stamp(both, dates, keep=lambda rd: in_month_window(F.col("_override_date"), rd))
    return dated.groupBy("contract_id", REPORT_DATE).agg(
        F.max(F.col("_reso").cast("int")).cast("boolean").alias("on_manual_reso"),
        F.max((~F.col("_reso")).cast("int")).cast("boolean").alias("on_manual_unreso"),
    )


def flag_manual_ids(contracts: DataFrame, flags: DataFrame) -> DataFrame:
    """Add ``on_manual_reso`` and ``on_manual_unreso``; listing never multiplies rows."""
    right, same = on_report_date(flags)
    joined = contracts.join(right, same, "left").drop("_listed_id", "_listed_date")
    return joined.withColumns(
        {
            "on_manual_reso": F.coalesce(F.col("on_manual_reso"), F.lit(False)),
            "on_manual_unreso": F.coalesce(F.col("on_manual_unreso"), F.lit(False)),
        }
    )


def conditional_update(df: DataFrame, column: str, writes: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Apply ``writes`` in order to ``column`` where each condition holds; the last wins."""
    value = F.col(column)
    for condition, new in writes:
        value = F.when(F.coalesce(condition, F.lit(False)), new).otherwise(value)
    return df.withColumn(column, value)


def apply_manual_overrides(contracts: DataFrame) -> DataFrame:
    """Force lower-case 'reso' then 'unreso' from the manual flags, recording why.

    The unresolved list is written last, so it wins. The roll direction is left
    as the classification set it.
    """
    reso, unreso = F.col("on_manual_reso"), F.col("on_manual_unreso")
    out = contracts.withColumn("cih_reso_reason", F.lit(None).cast(StringType()))
    out = conditional_update(
        out, "cih_reso", [(reso, F.lit(config.MANUAL_RESO)), (unreso, F.lit(config.MANUAL_UNRESO))]
    )
    out = conditional_update(
        out,
        "cih_reso_reason",
        [(reso, F.lit(config.MANUAL_RESO_REASON)), (unreso, F.lit(config.MANUAL_UNRESO_REASON))],
    )
    return out.drop("on_manual_reso", "on_manual_unreso")


def filter_bounce_status(bounces: DataFrame) -> DataFrame:
    """Bounces marked for the report, status compared lower-cased and untrimmed."""
    return bounces.where(equals_lower(F.col("status"), config.BOUNCE_ADD_STATUS))


def new_bounced_contracts(bounces: DataFrame, pooled: DataFrame) -> DataFrame:
    """Marked bounces whose id is on no pooled row; repeats stay.

    The pooled ids are made distinct first, which the anti join allows since
    it only tests existence; the partial aggregate runs map-side, so an id
    repeated on many pooled rows reaches the join once.
    """
    return (
        filter_bounce_status(bounces)
        .select("contract_id")
        .join(pooled.select("contract_id").distinct(), "contract_id", "left_anti")
    )


def append_bounced_contracts(
    contracts: DataFrame, new_ids: DataFrame, dates: Sequence[_dt.date]
) -> DataFrame:
    """Add one id-only row per new bounce and report date; other fields are null."""
    return contracts.unionByName(stamp(new_ids, dates), allowMissingColumns=True)


def apply_corrections(
    classified: DataFrame,
    cih: DataFrame,
    cih_removal: DataFrame,
    manual_reso: DataFrame,
    manual_unreso: DataFrame,
    dates: Sequence[_dt.date],
) -> DataFrame:
    """Cash-in-hand, removals and manual overrides on classified contracts, in order."""
    removals = hashed_if_many(windowed_removals(cih_removal, dates), dates)
    flags = hashed_if_many(manual_flags(manual_reso, manual_unreso, dates), dates)
    out = mark_cih(overlay_cih(classified, hashed_if_many(cih, dates)))
    return apply_manual_overrides(flag_manual_ids(overlay_cih_removal(out, removals), flags))


def bounced_rows(bounces: DataFrame, pooled: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """One id-only row (``contract_id``, ``report_date``) per new bounce and date."""
    return stamp(new_bounced_contracts(bounces, pooled), dates)


def correct_contracts(
    classified: DataFrame,
    pooled: DataFrame,
    cih: DataFrame,
    cih_removal: DataFrame,
    manual_reso: DataFrame,
    manual_unreso: DataFrame,
    bounces: DataFrame,
    dates: Sequence[_dt.date],
) -> DataFrame:
    """Apply every correction to classified contracts, then append new bounces."""
    out = apply_corrections(classified, cih, cih_removal, manual_reso, manual_unreso, dates)
    return out.unionByName(bounced_rows(bounces, pooled, dates), allowMissingColumns=True)
