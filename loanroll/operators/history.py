"""Comparisons over published reports of several dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABELS = ("reso_status", "reso_rate")
AMOUNTS = ("emi_collected", "lpp_collected")


class UnpublishedDateError(LookupError):
    """A report date without any published row."""


def report_diff(published: DataFrame, before: _dt.date, after: _dt.date) -> DataFrame:
    """Contracts that appeared, disappeared or changed between two report dates.

    A contract's rows of one date are one state: its distinct labels joined by
    ``|`` and its largest totals, since every row carries the full total. So
    repeated rows are no change. Both dates are read in one pass and meet in one
    aggregate. Fails if a date was never published.
    """
    dates = {"before": before, "after": after}
    there = {r[0] for r in published.where(F.col("report_date").isin(before, after)).select("report_date").distinct().collect()}
    missing = sorted(d.isoformat() for d in set(dates.values()) - there)
    if missing:
        raise UnpublishedDateError(f"no report was published for {', '.join(missing)}")

    def state(side: str) -> list:
        on = F.col("report_date") == F.lit(dates[side])
        sets = [F.sort_array(F.collect_set(F.when(on, F.col(c)))) for c in LABELS]
        labels = [F.when(F.size(s) > 0, F.array_join(s, "|")).alias(f"{c}_{side}") for c, s in zip(LABELS, sets)]
        amounts = [F.max(F.when(on, F.col(c))).alias(f"{c}_{side}") for c in AMOUNTS]
        return [F.max(on).alias(f"on_{side}"), *labels, *amounts]

    states = (
        published.where(F.col("report_date").isin(before, after)).groupBy("contract_id").agg(*state("before"), *state("after"))
    )
    differs = F.lit(False)
    for c in (*LABELS, *AMOUNTS):
        differs = differs | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    change = (
        F.when(~F.col("on_before"), "appeared").when(~F.col("on_after"), "disappeared").when(differs, "changed")
    )
    return (
        states.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("contract_id", "change", *(f"{c}_{s}" for c in (*LABELS, *AMOUNTS) for s in dates))
    )


def contract_status() -> Column:
    """Status of a contract on one date over all of its rows: any unresolved one decides, in any case of the label."""
    label = F.lower("reso_status")
    return F.when(F.max(label == "unreso"), "UNRESO").when(F.max(label == "reso"), "RESO")


def status_history(published: DataFrame) -> DataFrame:
    """Each contract's longest runs of successive publication dates with one resolution status.

    Any unresolved row makes a contract unresolved on that date, in any case of
    the label. A publication date without the contract ends a run, a day without
    any report doesn't.
    """
    # One row per publication date, so one task can number them.
    number = F.row_number().over(Window.orderBy("report_date"))
    dates = published.select("report_date").distinct().withColumn("number", number)
    dates = dates.withColumn("latest", F.max("number").over(Window.partitionBy()))
    daily = published.groupBy("contract_id", "report_date").agg(
        contract_status().alias("reso_status"),
        F.max("current_dpd").alias("worst_dpd"),
    )
    same = Window.partitionBy("contract_id", "reso_status").orderBy("number")
    return (
        daily.join(dates, "report_date")
        # Successive dates of one status keep the same distance to their place among them.
        .withColumn("run", F.col("number") - F.row_number().over(same))
        .groupBy("contract_id", "reso_status", "run")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").alias("reports"),
            F.max("worst_dpd").alias("worst_dpd"),
            (F.max("number") == F.max("latest")).alias("ongoing"),
        )
        .drop("run")
    )
