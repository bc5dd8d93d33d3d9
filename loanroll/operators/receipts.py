"""What single receipts lead to: the reports around them, receipts booked twice, and totals that repeats inflate."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanroll.operators import payments
from loanroll.operators.history import contract_status
from loanroll.operators.report import LoanInputs

#: Days between the two bookings of one receipt at most.
BOOKED_WITHIN_DAYS = 2


def received_money(*parts: str) -> Column:
    """The money of a payment; missing parts count as nothing."""
    return sum((F.coalesce(F.col(p), F.lit(0)) for p in parts), F.lit(0)).cast("decimal(20,2)")


def _receipts(payments_normal: DataFrame, payments_hybrid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Money received in each feed, in the common layout and with ``received``."""
    normal = payments.filter_relief_narration(payments.filter_balance_transfers(payments_normal))
    hybrid = payments.filter_transaction_events(payments_hybrid)
    return (
        payments.normal_layout(normal, received_money("principal", "interest", "excess", "charges").alias("received")),
        payments.hybrid_layout(hybrid, received_money("amount").alias("received"), "event_id"),
    )


def payment_effect(payments_normal: DataFrame, payments_hybrid: DataFrame, published: DataFrame) -> DataFrame:
    """Payments by their contract's category and status when they came, and its status in the next report.

    A payment belongs to the contract's latest report on or before its date. Payments are
    summed per contract and day and put in line with the contract's reports, so each finds
    the reports before and after it without being paired with all of them. A contract's
    line is no longer than the calendar, however many payments it has.
    """
    normal, hybrid = _receipts(payments_normal, payments_hybrid)
    labels = F.sort_array(F.collect_set("coll_cat"))
    reports = published.groupBy("contract_id", F.col("report_date").alias("day")).agg(
        F.struct(
            F.when(F.size(labels) > 0, F.array_join(labels, "|")).alias("coll_cat"), contract_status().alias("status")
        ).alias("report")
    )
    sums = (
        normal.unionByName(hybrid.drop("event_id"))
        .groupBy("contract_id", F.col("received_date").alias("day"))
        .agg(F.count("*").alias("payments"), F.sum("received").alias("received"))
    )
    line = Window.partitionBy("contract_id").orderBy("day", F.col("report").isNull())
    before = F.last("report", True).over(line.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("report", True).over(line.rowsBetween(0, Window.unboundedFollowing))
    dated = F.col("day").isNotNull()
    return (
        reports.unionByName(sums, allowMissingColumns=True)
        .withColumns({"before": F.when(dated, before), "after": F.when(dated, after)})
        .where("payments is not null")
        .groupBy(
            F.col("before.coll_cat").alias("coll_cat"), F.col("before.status").alias("status_before"), F.col("after.status").alias("status_after")
        )
        .agg(F.sum("payments").alias("payments"), F.sum("received").cast("decimal(28,2)").alias("received"))
    )


def newest_landings(landed: DataFrame) -> DataFrame:
    """Rows of each file's latest landing, without the landing's columns."""
    newest = landed.groupBy("file_name").agg(F.max("landing_no").alias("landing_no"))
    return landed.join(newest, ["file_name", "landing_no"], "left_semi").drop("file_name", "landing_no")


def _pair_up(normal: pa.Array, hybrid: pa.Array) -> pa.Array:
    """Places of receipts that pair up, as many as possible; both sides hold day numbers in order.

    The earliest receipts left either pair up, or the earlier one is too early for all others.
    """
    found = []
    for left, right in zip(normal.to_pylist(), hybrid.to_pylist()):
        pairs, i, j = [], 0, 0
        while i < len(left) and j < len(right):
            if abs(left[i] - right[j]) <= BOOKED_WITHIN_DAYS:
                pairs.append({"normal": i, "hybrid": j})
                i, j = i + 1, j + 1
            elif left[i] < right[j]:
                i += 1
            else:
                j += 1
        found.append(pairs)
    return pa.array(found, pa.list_(pa.struct([("normal", pa.int32()), ("hybrid", pa.int32())])))


def double_booked_payments(payments_normal: DataFrame, payments_hybrid: DataFrame) -> DataFrame:
    """Receipts of the same contract and amount in both feeds, at most two days apart.

    ``pairs`` is the largest number of pairs in which no receipt is used twice; the ids at
    equal positions of the two arrays form a pair. Repeated rows are one receipt. Only
    contracts and amounts that both feeds hold are brought together.
    """
    sides = []
    for feed, ref in zip(_receipts(payments_normal.distinct(), payments_hybrid.distinct()), ("payment_ref", "event_id")):
        usable = feed.where("contract_id is not null and received_date is not null and received > 0")
        entry = F.struct(F.unix_date("received_date").alias("day"), F.col(ref).alias("ref"))
        sides.append(usable.select("contract_id", F.col("received").alias("amount"), entry.alias("entry")))
    key = ["contract_id", "amount"]
    normal, hybrid = sides
    in_both = normal.select(*key).distinct().join(hybrid.select(*key).distinct(), key)
    lists = [
        side.join(in_both, key, "left_semi").groupBy(*key).agg(F.sort_array(F.collect_list("entry")).alias(name))
        for side, name in zip(sides, ("normal", "hybrid"))
    ]
    pair_up = F.arrow_udf(_pair_up, "array<struct<normal: int, hybrid: int>>").asNondeterministic()
    return (
        lists[0].join(lists[1], key)
        .withColumn("found", pair_up("normal.day", "hybrid.day"))
        .where(F.size("found") > 0)
        .select(
            *key,
            F.size("found").cast("long").alias("pairs"),
            F.transform("found", lambda p: F.get("normal", p["normal"])["ref"]).alias("transaction_ids"),
            F.transform("found", lambda p: F.get("hybrid", p["hybrid"])["ref"]).alias("event_ids"),
        )
    )


def overstated_collections(inputs: LoanInputs, report: DataFrame, report_date: Column) -> DataFrame:
    """Contracts whose published collections differ from what their payments are worth counted once.

    ``report`` is the daily report made from ``inputs``. It repeats a contract's totals on each
    of its rows, and counts a payment for every prior row that lets it and for every copy of
    its own row.
    """
    distinct = payments.filtered_payments(
        inputs.payments_normal.distinct(), inputs.payments_hybrid.distinct(),
        inputs.old_payments_normal, inputs.old_payments_hybrid, report_date,
    )
    # One copy of each profile, and of these the payment counts once.
    sums = payments.sums_to_judge(distinct)
    once = payments.let_through(sums, inputs.prior_report).groupBy("contract_id").agg(
        F.sum(F.coalesce("emi", F.lit(0)) + F.coalesce("lpp", F.lit(0))).cast("decimal(28,2)").alias("received")
    )
    published = report.groupBy("contract_id").agg(
        F.count("*").alias("report_rows"),
        F.sum(F.col("emi_collected") + F.col("lpp_collected")).cast("decimal(28,2)").alias("published"),
    )
    return (
        published.join(once, "contract_id", "left")
        .withColumn("received", F.coalesce("received", F.lit(0).cast("decimal(28,2)")))
        .where("published <> received")
        .select("contract_id", "report_rows", "published", "received")
    )
