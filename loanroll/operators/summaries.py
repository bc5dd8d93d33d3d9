"""Desk summaries of the published report.

Both are grouped sums over report rows, keyed by ``report_date`` so they work
on one day's report or on many published partitions at once. The partial
aggregate runs map-side, so each task sends at most one row per group to the
shuffle, and the result has a few dozen rows per date whatever the book size.
Id-only rows of newly bounced contracts fall in the null groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanroll.functions.buckets import dpd_bucket
from loanroll.operators.dating import REPORT_DATE

# Totals of money columns over a whole book keep the cents but widen the
# integer part beyond a single contract's amount type.
TOTAL = DecimalType(28, 2)


def _total(column: str) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL).alias(column)


def collections_by_bucket(report: DataFrame) -> DataFrame:
    """Per date, collection category and published status: contracts and totals.

    ``contracts`` counts report rows; the money columns sum outstanding
    principal, instalments due and the eligible instalments and penalties
    collected, 0 where every value is null.
    """
    return report.groupBy(REPORT_DATE, "coll_cat", "reso_status").agg(
        F.count(F.lit(1)).alias("contracts"),
        _total("current_pos"),
        _total("emi_due"),
        _total("emi_collected"),
        _total("lpp_collected"),
    )


def roll_matrix(report: DataFrame) -> DataFrame:
    """Per date, opening bucket, month-end projected bucket and roll direction.

    The buckets come from the opening and projected days past due; each cell
    counts report rows and sums their opening and current outstanding
    principal.
    """
    return report.groupBy(
        REPORT_DATE,
        dpd_bucket(F.col("opening_dpd")).alias("opening_bucket"),
        dpd_bucket(F.col("projected_dpd")).alias("projected_bucket"),
        "reso_rate",
    ).agg(
        F.count(F.lit(1)).alias("contracts"),
        _total("opening_pos"),
        _total("current_pos"),
    )
