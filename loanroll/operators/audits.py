"""What became of the money in the payment feeds and of the hand-kept corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanroll.functions.dates import convert_to_date, in_month_window
from loanroll.operators import payments
from loanroll.operators.corrections import filter_bounce_status
from loanroll.operators.delinquency import filter_pool
from loanroll.operators.receipts import received_money
from loanroll.operators.report import LoanInputs

#: Decides, with its contract's prior rows, whether a payment counts.
JUDGED_BY = ("contract_id", "received_date", "auto_debit", "tagged")


def _left_out(inputs: LoanInputs, report_date: Column) -> tuple[DataFrame, DataFrame]:
    """Both feeds with ``outcome``, why a payment is left out before it is judged; null for the others."""
    no_contract = F.col("contract_id").isNull()
    normal = inputs.payments_normal.withColumn(
        "outcome",
        F.when(~payments.from_month(report_date), "outside month")
        .when(payments.is_balance_transfer(), "balance transfer")
        .when(payments.is_relief(), "relief fund")
        .when(no_contract, "no contract"),
    )
    hybrid = inputs.payments_hybrid.withColumn(
        "outcome", F.when(~payments.is_transaction(), "not a transaction").when(no_contract, "no contract")
    )
    return normal, hybrid


def reconcile_collections(inputs: LoanInputs, report_date: Column) -> DataFrame:
    """All money in both feeds by ``feed`` and ``outcome``: what the report counts, and why the rest is left out.

    ``received`` adds up to all money in the feeds and ``counted`` to the eligible
    collections, where a payment counts once for each of its contract's prior rows that
    lets it.

    Payments are summed over all that decides their outcome before they meet the prior
    report, which is reduced to its distinct profiles. Whether all or any of a payment's
    prior rows exclude it then is an aggregate over a few profiles; no pairs of payments
    and prior rows are made.
    """
    normal, hybrid = _left_out(inputs, report_date)
    normal = payments.tag_old_payments(
        normal, payments.distinct_keys(inputs.old_payments_normal, "transaction_id"), "transaction_id"
    )
    hybrid = payments.tag_old_payments(hybrid, payments.distinct_keys(inputs.old_payments_hybrid, "narration"), "narration")
    both = payments.normal_layout(normal, "outcome", received_money("principal", "interest", "excess", "charges").alias("received")).unionByName(
        payments.hybrid_layout(hybrid, "outcome", received_money("amount").alias("received"))
    )
    judged = F.col("outcome").isNull()
    sums = (
        both.withColumn("auto_debit", payments.is_auto_debit(F.col("payment_mode")))
        .groupBy("feed", "outcome", *(F.when(judged, F.col(c)).alias(c) for c in JUDGED_BY))
        .agg(
            F.count("*").alias("payments"),
            F.sum("received").cast("decimal(28,2)").alias("received"),
            (F.coalesce(F.sum("emi"), F.lit(0)) + F.coalesce(F.sum("lpp"), F.lit(0))).cast("decimal(28,2)").alias("worth"),
        )
    )

    profiles = payments.prior_profiles(inputs.prior_report)
    days = payments.days_before_bounce(F.col("bounced_date"), F.col("received_date"))
    early = payments.excluded_pre_bounce(F.col("coll_cat"), days)
    auto = payments.excluded_auto_debit(F.col("coll_cat"), F.coalesce("has_cih_date", F.lit(False)), F.col("auto_debit"))
    counts = payments.eligibility(F.col("tagged"), early, auto) == "Y"
    verdicts = (
        sums.join(profiles, F.col("contract_id") == F.col("_prior_contract_id"), "left")
        .groupBy(*sums.columns)
        .agg(
            F.sum(F.when(counts, F.coalesce("_copies", F.lit(1))).otherwise(0)).alias("times"),
            F.max(early).alias("early"),
        )
    )
    listed = (
        filter_pool(inputs.prior_report).select("contract_id")
        .union(filter_bounce_status(inputs.bounces).select("contract_id"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    outcome = (
        F.when(~judged, F.col("outcome"))
        .when((F.col("times") == 0) & F.col("early"), "before bounce")
        .when(F.col("times") == 0, "auto debit")
        .when(F.col("listed").isNull(), "not in report")
        .otherwise("reported")
    )
    return (
        verdicts.join(listed, "contract_id", "left")
        .groupBy("feed", outcome.alias("outcome"))
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("received").cast("decimal(28,2)").alias("received"),
            F.sum(F.when(judged, F.col("worth") * F.col("times")).otherwise(0)).cast("decimal(28,2)").alias("counted"),
        )
    )


def stripped_upper(contract_id: Column) -> Column:
    """An id in upper case without white space of any kind at its ends."""
    return F.upper(F.regexp_replace(contract_id, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))


def audit_corrections(inputs: LoanInputs, report_date: Column) -> DataFrame:
    """One row per correction of the day: whether it took effect and, if not, why.

    Corrections only match a pooled contract whose id is written in the same way. Where
    an id matches once white space and case are put right, ``meant_id`` names the
    contract. Corrections that another list overrules are told apart.
    """

    def rows(source: str, list_: DataFrame, date: str | None) -> DataFrame:
        day = F.lit(None).cast("date") if date is None else convert_to_date(F.col(date))
        dated = F.lit(True) if date is None else day.isNotNull()
        in_window = F.lit(True) if date is None else in_month_window(day, report_date)
        # The cash-in-hand file is matched in upper case.
        key = F.upper("contract_id") if date is None else F.col("contract_id")
        return list_.select(
            F.lit(source).alias("source"), "contract_id", key.alias("key"), dated.alias("dated"), in_window.alias("in_window")
        )

    removals = rows("cih_removal", inputs.cih_removal, "cih_date")
    unresolved = rows("manual_unreso", inputs.manual_unreso, "override_date")
    corrections = (
        rows("cih", inputs.cih, None)
        .union(removals)
        .union(rows("manual_reso", inputs.manual_reso, "override_date"))
        .union(unresolved)
        .withColumn("clean", stripped_upper(F.col("contract_id")))
    )
    # The list that each of these overrules.
    overruling = (
        removals.where("in_window").select(F.lit("cih").alias("source"), "key")
        .union(unresolved.where("in_window").select(F.lit("manual_reso").alias("source"), "key"))
        .distinct()
        .withColumn("overruled", F.lit(True))
    )
    pooled = filter_pool(inputs.prior_report).select("contract_id").distinct()
    exact = pooled.select(F.col("contract_id").alias("key"), F.lit(True).alias("there"))
    near = pooled.groupBy(stripped_upper(F.col("contract_id")).alias("clean")).agg(F.min("contract_id").alias("meant"))
    outcome = (
        F.when(F.coalesce("clean", F.lit("")) == "", "no id")
        .when(~F.col("dated"), "unreadable date")
        .when(~F.col("in_window"), "outside window")
        .when(F.col("there").isNull() & F.col("meant").isNotNull(), "misspelt")
        .when(F.col("there").isNull(), "not in report")
        .when(F.col("overruled"), "overruled")
        .otherwise("applied")
    )
    return (
        corrections.join(exact, "key", "left")
        .join(near, "clean", "left")
        .join(overruling, ["source", "key"], "left")
        .withColumn("outcome", outcome)
        .select("source", "contract_id", "outcome", F.when(F.col("outcome") == "misspelt", F.col("meant")).alias("meant_id"))
    )
