"""How much bounced money is still open, and since when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanroll.functions.numbers import MONEY
from loanroll.operators.payments import (
    filter_balance_transfers,
    filter_relief_narration,
    filter_transaction_events,
    hybrid_layout,
    normal_layout,
)

#: Room for sums while they are held between their bounds.
WIDE = "decimal(28,2)"


def _after(state: Column, day: Column) -> Column:
    """The open amount after one more day, with what bounced so far and the first day of the open stretch."""
    bounced = (state["bounced"] + day["bounced"]).cast(WIDE)
    moved = (state["open"] + day["bounced"] - day["received"]).cast(WIDE)
    left = F.least(bounced, F.greatest(moved, F.lit(0).cast(WIDE)))
    since = F.when(left > 0, F.coalesce(state["since"], day["day"]))
    return F.struct(bounced.alias("bounced"), left.alias("open"), since.alias("since"))


def bounce_recovery(bounces: DataFrame, payments_normal: DataFrame, payments_hybrid: DataFrame) -> DataFrame:
    """Each bounced contract's open amount: what bounced, less what was received since.

    A day adds its bounces and takes off its receipts. The amount then is held between
    0 and all that has bounced so far, so early overpayments don't count for later
    bounces, and a reversed payment reopens no more than was bounced. ``open_since`` is
    the first day of the last unbroken stretch above 0.

    The bounds make days depend on their order. Bounces and receipts are therefore
    summed per contract and day first, in every task; a contract with any number of
    payments has no more rows left than the calendar has days, and these are gone through
    in order.
    """
    nothing = F.lit(0).cast(WIDE)
    bounced = (
        bounces.where(F.col("bounce_date").isNotNull() & F.col("contract_id").isNotNull())
        .groupBy("contract_id", F.col("bounce_date").alias("day"))
        .agg(F.sum(F.greatest(F.coalesce("bounce_amount", F.lit(0)), F.lit(0))).cast(WIDE).alias("bounced"))
    )
    firsts = bounced.groupBy("contract_id").agg(F.min("day").alias("first"))

    normal = normal_layout(filter_relief_narration(filter_balance_transfers(payments_normal)))
    hybrid = hybrid_layout(filter_transaction_events(payments_hybrid))
    received = (
        normal.unionByName(hybrid)
        .where(F.col("received_date").isNotNull() & F.col("emi").isNotNull())
        .groupBy("contract_id", F.col("received_date").alias("day"))
        .agg(F.sum("emi").cast(WIDE).alias("received"))
        .join(firsts, "contract_id")
        .where("day >= first")
    )
    days = bounced.withColumn("received", nothing).unionByName(
        received.select("contract_id", "day", nothing.alias("bounced"), "received")
    )
    start = F.struct(nothing.alias("bounced"), nothing.alias("open"), F.lit(None).cast("date").alias("since"))
    by_day = F.sort_array(F.collect_list(F.struct("day", "bounced", "received")))
    return (
        days.groupBy("contract_id", "day")
        .agg(F.sum("bounced").cast(WIDE).alias("bounced"), F.sum("received").cast(WIDE).alias("received"))
        .groupBy("contract_id")
        .agg(F.aggregate(by_day, start, _after).alias("end"))
        .select(
            "contract_id",
            F.col("end.bounced").cast(MONEY).alias("bounced_amount"),
            F.col("end.open").cast(MONEY).alias("open_amount"),
            F.col("end.since").alias("open_since"),
        )
    )
