"""Current lateness, month-end projection and resolution labels.

The prior report gives each contract its opening position; the PAR report
gives how late it is today. Each pooled contract gets its worst PAR lateness,
a projection of that lateness to month end, a resolved/unresolved label and a
roll direction.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanroll import config
from loanroll.functions.buckets import bucket_index
from loanroll.functions.dates import (
    as_of_date,
    convert_to_date,
    days_remaining_in_month,
    is_31_day_month,
)
from loanroll.functions.text import in_list
from loanroll.operators.dating import REPORT_DATE, stamp


def in_pool(pools: Iterable[str] = config.POOLS) -> Column:
    """Whether a contract is in one of the covered co-lending pools; false without a pool."""
    return in_list(F.col("colend_ratio"), pools)


def filter_pool(prior_report: DataFrame, pools: Iterable[str] = config.POOLS) -> DataFrame:
    """Contracts of the covered co-lending pools, matched exactly."""
    return prior_report.where(F.col("colend_ratio").isin(list(pools)))


def filter_par_reported(par: DataFrame) -> DataFrame:
    """PAR rows except those whose ageing-for-PAR cell is one space; nulls stay."""
    return par.where(~F.col("ageing_for_par").eqNullSafe(" "))


def sort_by_late_days(par: DataFrame) -> DataFrame:
    """PAR rows, most late first, nulls last."""
    return par.orderBy(F.col("late_days").desc_nulls_last())


def worst_dpd_per_contract(par: DataFrame) -> DataFrame:
    """Largest late days per contract over its reported PAR rows.

    A grouped ``max`` rather than a sort-and-deduplicate: it combines map-side,
    so a contract with very many PAR rows costs one partial row per task.
    """
    return (
        filter_par_reported(par)
        .where(F.col("contract_id").isNotNull())
        .groupBy("contract_id")
        .agg(F.max("late_days").alias("late_days"))
    )


def join_par_dpd(contracts: DataFrame, worst: DataFrame) -> DataFrame:
    """Set ``current_dpd`` from the worst PAR row; no row or null means 0."""
    right = worst.select("contract_id", F.col("late_days").alias("_worst_late_days"))
    joined = contracts.drop("current_dpd").join(right, "contract_id", "left")
    return joined.withColumn(
        "current_dpd", F.coalesce(F.col("_worst_late_days"), F.lit(0))
    ).drop("_worst_late_days")


def projected_dpd(current_dpd: Column, opening_dpd: Column, report_date: Column) -> Column:
    """Current lateness carried to month end, one day less at 31-day month edges.

    The days are counted from the day before the report date, so on the 1st
    none remain; the 31-day test uses the report date's own month.
    """
    remaining = days_remaining_in_month(as_of_date(report_date))
    edge = is_31_day_month(report_date) & in_list(opening_dpd, config.MONTH_EDGE_DPD)
    return current_dpd + remaining - F.when(edge, F.lit(1)).otherwise(F.lit(0))


def project_month_end_dpd(contracts: DataFrame, report_date: Column | None = None) -> DataFrame:
    rd = F.col(REPORT_DATE) if report_date is None else report_date
    return contracts.withColumn(
        "projected_dpd", projected_dpd(F.col("current_dpd"), F.col("opening_dpd"), rd)
    )


def resolution(
    coll_cat: Column,
    risk_cat: Column,
    opening_dpd: Column,
    current_dpd: Column,
    projected: Column,
) -> Column:
    """RESO or UNRESO, first matching rule wins.

    Fully current is resolved; deep contracts opened above 180 days are
    resolved only below 90 projected days; watched risk outside the exempt
    category, and current-category contracts that are late, are unresolved; a
    projection that worsens the opening bucket is unresolved; the rest are
    resolved.
    """
    deep = in_list(coll_cat, config.DEEP_CATEGORIES)
    worse = F.coalesce(bucket_index(projected) > bucket_index(opening_dpd), F.lit(False))
    watched = F.coalesce(risk_cat == config.WATCH_RISK, F.lit(False)) & ~F.coalesce(
        coll_cat == config.WATCH_EXEMPT_CATEGORY, F.lit(False)
    )
    return (
        F.when(current_dpd == 0, F.lit(config.RESO))
        .when(
            deep & F.coalesce(opening_dpd > config.DEEP_OPENING_MIN_DPD, F.lit(False)),
            F.when(projected < config.DEEP_RESOLVED_BELOW_DPD, F.lit(config.RESO)).otherwise(
                F.lit(config.UNRESO)
            ),
        )
        .when(watched, F.lit(config.UNRESO))
        .when(F.coalesce(coll_cat == config.CURRENT_BUCKET, F.lit(False)), F.lit(config.UNRESO))
        .when(worse, F.lit(config.UNRESO))
        .otherwise(F.lit(config.RESO))
    )


def roll(resolution_label: Column, current_dpd: Column, projected: Column, opening_dpd: Column) -> Column:
    """NORM, STAB, FLOW or ROLLBACK from the uncorrected resolution label."""
    same = F.coalesce(bucket_index(projected) == bucket_index(opening_dpd), F.lit(False))
    return (
        F.when(resolution_label == config.UNRESO, F.lit(config.ROLL_FLOW))
        .when(current_dpd == 0, F.lit(config.ROLL_NORMAL))
        .when(same, F.lit(config.ROLL_STABLE))
        .otherwise(F.lit(config.ROLL_BACK))
    )


def classify_resolution(contracts: DataFrame) -> DataFrame:
    return contracts.withColumn(
        "cih_reso",
        resolution(
            F.col("coll_cat"),
            F.col("risk_cat"),
            F.col("opening_dpd"),
            F.col("current_dpd"),
            F.col("projected_dpd"),
        ),
    )


def classify_roll(contracts: DataFrame) -> DataFrame:
    return contracts.withColumn(
        "reso_rate",
        roll(F.col("cih_reso"), F.col("current_dpd"), F.col("projected_dpd"), F.col("opening_dpd")),
    )


def classify_contracts(
    prior_report: DataFrame, par: DataFrame, dates: Sequence[_dt.date]
) -> DataFrame:
    """Pooled contracts with current and projected DPD, resolution and roll.

    Stale values of yesterday's report (status, rate, current DPD, label) are
    replaced; ``cih_date`` is parsed; every row carries its ``report_date``.
    The PAR join runs before rows are stamped with dates, so a backfill of many
    dates still joins each contract once.
    """
    pooled = filter_pool(prior_report).drop("reso_status", "reso_rate", "cih_reso")
    with_dpd = join_par_dpd(pooled, worst_dpd_per_contract(par))
    dated = stamp(with_dpd, dates).withColumn("cih_date", convert_to_date(F.col("cih_date")))
    return classify_roll(classify_resolution(project_month_end_dpd(dated)))
