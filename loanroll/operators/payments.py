"""Eligible collections from the normal and hybrid payment feeds.

Each feed is filtered by its own rules, tagged against its old-payment list,
paired with the contract's row of the unfiltered prior report and judged:
tagged payments count; pre-bounce payments on current contracts and cheque or
auto-debit payments on deep contracts without a CIH date do not.

Both feeds are brought to one layout (``feed``, ``payment_ref``,
``contract_id``, ``received_date``, ``payment_mode``, ``tagged``, ``emi``,
``lpp``) so they share one enrichment join and one aggregate.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanroll import config
from loanroll.functions.dates import convert_to_date
from loanroll.functions.numbers import MONEY
from loanroll.functions.text import contains_text, equals_lower, in_list, non_empty
from loanroll.operators.dating import stamp

NORMAL = "normal"
HYBRID = "hybrid"
MONTH = "month_start"


# Feed filters -----------------------------------------------------------------


def from_month(report_date: Column) -> Column:
    """Dated on or after the first of the report month; false without a date."""
    return F.coalesce(F.col("payment_date") >= F.trunc(report_date, "month"), F.lit(False))


def is_balance_transfer() -> Column:
    """The balance-transfer mode, matched case-sensitively."""
    return F.col("payment_mode").eqNullSafe(config.BALANCE_TRANSFER_MODE)


def is_relief() -> Column:
    """A narration that mentions the relief fund in any case."""
    return contains_text(F.col("narration"), config.RELIEF_FUND_PHRASE)


def is_transaction() -> Column:
    """An event type of 'transaction' in any case, untrimmed."""
    return equals_lower(F.col("event_type"), config.TRANSACTION_EVENT)


def filter_payments_from_month(payments_normal: DataFrame, report_date: Column) -> DataFrame:
    """Normal payments dated on or after the first of the report month; no upper bound."""
    return payments_normal.where(F.col("payment_date") >= F.trunc(report_date, "month"))


def filter_balance_transfers(payments_normal: DataFrame) -> DataFrame:
    """Drop the balance-transfer mode; null modes stay."""
    return payments_normal.where(~is_balance_transfer())


def filter_relief_narration(payments_normal: DataFrame) -> DataFrame:
    """Drop narrations mentioning the relief fund; null narrations stay."""
    return payments_normal.where(~is_relief())


def filter_transaction_events(payments_hybrid: DataFrame) -> DataFrame:
    """Hybrid events that are transactions."""
    return payments_hybrid.where(is_transaction())


def filter_normal_feed(payments_normal: DataFrame, report_date: Column) -> DataFrame:
    return filter_relief_narration(
        filter_balance_transfers(filter_payments_from_month(payments_normal, report_date))
    )


# Old-payment tags -------------------------------------------------------------


def distinct_keys(old_payments: DataFrame, column: str) -> DataFrame:
    """Distinct non-null, non-empty keys of an old-payment list, as ``key``."""
    return (
        old_payments.select(F.col(column).alias("key"))
        .where(non_empty(F.col("key")))
        .distinct()
    )


def tag_old_payments(payments: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Add ``tagged``: the payment's ``column`` equals a listed key exactly.

    The keys are distinct, so the left join never multiplies payments; null or
    empty values never match because the key list holds neither.
    """
    right = keys.select(F.col("key").alias("_tag_key"), F.lit(True).alias("_tag_hit"))
    joined = payments.join(right, F.col(column) == F.col("_tag_key"), "left")
    return joined.withColumn("tagged", F.col("_tag_hit").isNotNull()).drop("_tag_key", "_tag_hit")


def filter_tagged(tagged_payments: DataFrame) -> DataFrame:
    return tagged_payments.where("tagged").drop("tagged")


# One layout for both feeds ----------------------------------------------------


def split_normal(payments_normal: DataFrame) -> tuple[Column, Column]:
    """Instalment (principal + interest + excess; null if any is null) and penalty."""
    emi = (F.col("principal") + F.col("interest") + F.col("excess")).cast(MONEY)
    return emi, F.col("charges").cast(MONEY)


def normal_layout(payments_normal: DataFrame, *others: str | Column) -> DataFrame:
    emi, lpp = split_normal(payments_normal)
    cols = [
        F.lit(NORMAL).alias("feed"),
        F.col("transaction_id").alias("payment_ref"),
        "contract_id",
        "payment_date",
        "received_date",
        "payment_mode",
        emi.alias("emi"),
        lpp.alias("lpp"),
    ]
    if "tagged" in payments_normal.columns:
        cols.append("tagged")
    return payments_normal.select(*cols, *others)


def hybrid_layout(payments_hybrid: DataFrame, *others: str | Column) -> DataFrame:
    cols = [
        F.lit(HYBRID).alias("feed"),
        F.col("event_id").cast("string").alias("payment_ref"),
        "contract_id",
        F.lit(None).cast("date").alias("payment_date"),
        convert_to_date(F.col("event_date")).alias("received_date"),
        "payment_mode",
        F.col("amount").cast(MONEY).alias("emi"),
        F.lit(None).cast(MONEY).alias("lpp"),
    ]
    if "tagged" in payments_hybrid.columns:
        cols.append("tagged")
    return payments_hybrid.select(*cols, *others)


def split_payment(payments_normal: DataFrame, payments_hybrid: DataFrame) -> DataFrame:
    """Every payment of both feeds with its instalment and penalty parts."""
    cols = ["feed", "payment_ref", "contract_id", "emi", "lpp"]
    return normal_layout(payments_normal).select(cols).unionByName(
        hybrid_layout(payments_hybrid).select(cols)
    )


def filtered_payments(
    payments_normal: DataFrame,
    payments_hybrid: DataFrame,
    old_payments_normal: DataFrame,
    old_payments_hybrid: DataFrame,
    report_date: Column,
) -> DataFrame:
    """Both feeds after their own filters, tagged, in the common layout."""
    normal = tag_old_payments(
        filter_normal_feed(payments_normal, report_date),
        distinct_keys(old_payments_normal, "transaction_id"),
        "transaction_id",
    )
    hybrid = tag_old_payments(
        filter_transaction_events(payments_hybrid),
        distinct_keys(old_payments_hybrid, "narration"),
        "narration",
    )
    return normal_layout(normal).unionByName(hybrid_layout(hybrid))


# Enrichment and eligibility ---------------------------------------------------


def prior_payment_view(prior_report: DataFrame) -> DataFrame:
    """The prior report's fields that judge a payment, from its unfiltered rows."""
    raw_cih = F.col("cih_date").cast("string")
    return prior_report.select(
        F.col("contract_id").alias("_prior_contract_id"),
        "coll_cat",
        convert_to_date(F.col("bounced_date")).alias("bounced_date"),
        (raw_cih.isNotNull() & (raw_cih != config.NO_CIH_DATE)).alias("has_cih_date"),
    ).where(F.col("_prior_contract_id").isNotNull())


def prior_profiles(prior_report: DataFrame) -> DataFrame:
    """Distinct judging fields per contract, with ``_copies``, their row count.

    Grouped map-side first, so repeated prior-report rows of one contract
    shrink to one row per distinct profile before any shuffle.
    """
    view = prior_payment_view(prior_report)
    return view.groupBy(*view.columns).agg(F.count(F.lit(1)).alias("_copies"))


def enrich_payments(payments: DataFrame, prior_report: DataFrame) -> DataFrame:
    """Pair each payment with every prior-report row of its contract, or none.

    Skew: one contract may own a large share of payments. The join is left
    outer with payments on the streamed side, which adaptive execution can
    split into several tasks per hot key.
    """
    prior = prior_payment_view(prior_report)
    joined = payments.join(prior, F.col("contract_id") == F.col("_prior_contract_id"), "left")
    return joined.withColumn(
        "has_cih_date", F.coalesce(F.col("has_cih_date"), F.lit(False))
    ).drop("_prior_contract_id")


def days_before_bounce(bounced_date: Column, received_date: Column) -> Column:
    return F.datediff(bounced_date, received_date)


def is_auto_debit(payment_mode: Column) -> Column:
    """Mode, lower-cased and untrimmed, equals 'pdc' or contains 'nach'."""
    mode = F.lower(payment_mode)
    return F.coalesce(mode == config.CHEQUE_MODE, F.lit(False)) | F.coalesce(
        mode.contains(config.AUTO_DEBIT_MARKER), F.lit(False)
    )


def excluded_auto_debit(coll_cat: Column, has_cih_date: Column, auto_debit: Column) -> Column:
    return in_list(coll_cat, config.DEEP_CATEGORIES) & ~has_cih_date & auto_debit


def excluded_pre_bounce(coll_cat: Column, days_to_bounce: Column) -> Column:
    return F.coalesce(coll_cat == config.CURRENT_BUCKET, F.lit(False)) & F.coalesce(
        days_to_bounce > 0, F.lit(False)
    )


def eligibility(tagged: Column, pre_bounce: Column, auto_debit_excluded: Column) -> Column:
    """'Y' or 'N': a tag counts; pre-bounce and deep auto-debit payments do not."""
    return (
        F.when(tagged, F.lit("Y"))
        .when(pre_bounce, F.lit("N"))
        .when(auto_debit_excluded, F.lit("N"))
        .otherwise(F.lit("Y"))
    )


def judge_payments(enriched: DataFrame) -> DataFrame:
    """Add ``days_before_bounce``, both exclusion flags and ``eligible``."""
    days = days_before_bounce(F.col("bounced_date"), F.col("received_date"))
    pre = excluded_pre_bounce(F.col("coll_cat"), days)
    auto = excluded_auto_debit(
        F.col("coll_cat"), F.col("has_cih_date"), is_auto_debit(F.col("payment_mode"))
    )
    return enriched.withColumns(
        {
            "days_before_bounce": days,
            "excluded_pre_bounce": pre,
            "excluded_auto_debit": auto,
            "eligible": eligibility(F.col("tagged"), pre, auto),
        }
    )


def sum_collections(considered: DataFrame, keys: Sequence[str] = ("contract_id",)) -> DataFrame:
    """Total instalments and penalties per key; an all-null total is 0."""
    return (
        considered.where(F.col("contract_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("emi"), F.lit(0)).cast(MONEY).alias("emi_collected"),
            F.coalesce(F.sum("lpp"), F.lit(0)).cast(MONEY).alias("lpp_collected"),
        )
    )


# Totals for the report --------------------------------------------------------


def sums_to_judge(layout: DataFrame, *others: Column) -> DataFrame:
    """Payments summed over all that decides whether they count, and over ``others``."""
    return (
        layout.where(F.col("contract_id").isNotNull())
        .groupBy(
            "contract_id",
            "received_date",
            is_auto_debit(F.col("payment_mode")).alias("auto_debit"),
            "tagged",
            *others,
        )
        .agg(F.sum("emi").alias("emi"), F.sum("lpp").alias("lpp"))
    )


def let_through(sums: DataFrame, prior_report: DataFrame) -> DataFrame:
    """The ``sums_to_judge`` rows that count under at least one prior-report row of their contract, each once."""
    profiles = prior_profiles(prior_report)
    days = days_before_bounce(F.col("bounced_date"), F.col("received_date"))
    has_cih_date = F.coalesce(F.col("has_cih_date"), F.lit(False))
    verdict = eligibility(
        F.col("tagged"),
        excluded_pre_bounce(F.col("coll_cat"), days),
        excluded_auto_debit(F.col("coll_cat"), has_cih_date, F.col("auto_debit")),
    )
    return (
        sums.join(profiles, F.col("contract_id") == F.col("_prior_contract_id"), "left")
        .where(verdict == "Y")
        .select(*sums.columns)
        .distinct()
    )


def judged_totals(sums: DataFrame, prior_report: DataFrame, keys: Sequence[str] = ("contract_id",)) -> DataFrame:
    """Eligible totals per key of ``sums_to_judge`` rows, once per prior-report row of the contract."""
    profiles = prior_profiles(prior_report)
    joined = sums.join(profiles, F.col("contract_id") == F.col("_prior_contract_id"), "left")
    days = days_before_bounce(F.col("bounced_date"), F.col("received_date"))
    copies = F.coalesce(F.col("_copies"), F.lit(1))
    counted = joined.withColumns(
        {"emi": F.col("emi") * copies, "lpp": F.col("lpp") * copies}
    ).where(
        eligibility(
            F.col("tagged"),
            excluded_pre_bounce(F.col("coll_cat"), days),
            excluded_auto_debit(
                F.col("coll_cat"), F.coalesce(F.col("has_cih_date"), F.lit(False)), F.col("auto_debit")
            ),
        )
        == "Y"
    )
    return sum_collections(counted, keys)


def collections_by_month(
    prior_report: DataFrame,
    payments_normal: DataFrame,
    payments_hybrid: DataFrame,
    old_payments_normal: DataFrame,
    old_payments_hybrid: DataFrame,
    months: Sequence[_dt.date],
    per_feed: bool = False,
) -> DataFrame:
    """Eligible totals per contract for each report month in ``months``.

    With ``per_feed``, the feeds are totalled apart and ``feed`` names them.

    Eligibility depends on a payment only through its contract, received date,
    mode class and tag, so payments are summed over those keys before they
    meet the prior report. The partial aggregate runs map-side, which turns a
    contract holding a large share of all payments into a handful of rows
    before any shuffle. The prior report is reduced the same way, to its
    distinct judging profiles per contract with a copy count, so a contract
    listed many times joins once per profile and its sums are weighted by the
    count: exactly the total over every payment and prior-row pair, without
    emitting the pairs. The
    normal feed's month filter is the only date rule, so the work grows with
    the number of distinct report months, not report dates.
    """
    first_month = F.lit(min(months))
    normal = tag_old_payments(
        filter_relief_narration(filter_balance_transfers(payments_normal)).where(
            F.col("payment_date") >= first_month
        ),
        distinct_keys(old_payments_normal, "transaction_id"),
        "transaction_id",
    )
    hybrid = tag_old_payments(
        filter_transaction_events(payments_hybrid),
        distinct_keys(old_payments_hybrid, "narration"),
        "narration",
    )

    normal_sums = stamp(
        sums_to_judge(normal_layout(normal), F.trunc("payment_date", "month").alias("_pay_month")),
        months,
        keep=lambda m: F.col("_pay_month") >= m,
        name=MONTH,
    )
    hybrid_sums = stamp(sums_to_judge(hybrid_layout(hybrid)), months, name=MONTH)
    sums = (
        normal_sums.drop("_pay_month")
        .withColumn("feed", F.lit(NORMAL))
        .unionByName(hybrid_sums.withColumn("feed", F.lit(HYBRID)))
    )
    return judged_totals(sums, prior_report, ("contract_id", MONTH, *(["feed"] if per_feed else [])))
