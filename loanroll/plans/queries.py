"""Query entry points: each takes a session and a folder of input tables.

Every function reads the inputs it needs from ``tables_dir`` (one
``<input>.parquet`` per input) and returns a lazy DataFrame. The report date
defaults to the session setting ``spark.loanroll.reportDate`` or, without it,
to ``config.DEFAULT_REPORT_DATE``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanroll import config
from loanroll.functions import buckets, dates, numbers, text
from loanroll.operators import audits, corrections, delinquency, forecasts, history, payments, receipts, recovery, report, summaries
from loanroll.operators.dating import REPORT_DATE, stamp
from loanroll.schemas import REPORT_COLUMNS
from loanroll.sources import manifest as manifest_source
from loanroll.sources.tables import read_table, table_path

PAYMENT_KEYS = ["feed", "payment_ref", "contract_id"]


def report_date_of(spark: SparkSession, report_date: _dt.date | str | None = None) -> _dt.date:
    if report_date is None:
        report_date = spark.conf.get(config.REPORT_DATE_CONF, None) or config.DEFAULT_REPORT_DATE
    if isinstance(report_date, str):
        report_date = _dt.date.fromisoformat(report_date)
    return report_date


def load_inputs(spark: SparkSession, tables_dir: str) -> report.LoanInputs:
    names = report.LoanInputs.__dataclass_fields__
    return report.LoanInputs(**{n: read_table(spark, tables_dir, n) for n in names})


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _manifest_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_source.valid_report_dates(_t(spark, tables_dir, "run_manifest"))


def _distinct_text(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("raw").isNotNull()).distinct()


# Scalar rules over the tables' own values -----------------------------------


def days_remaining_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days left in each manifest report date's month after that date."""
    d = F.col("report_date")
    return _manifest_dates(spark, tables_dir).select(
        d, dates.days_remaining_in_month(d).alias("days_remaining")
    )


def as_of_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day before each manifest report date."""
    d = F.col("report_date")
    return _manifest_dates(spark, tables_dir).select(d, dates.as_of_date(d).alias("as_of_date"))


def month_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correction window of each manifest report date."""
    d = F.col("report_date")
    start, end = dates.month_window(d)
    return _manifest_dates(spark, tables_dir).select(
        d, start.alias("window_start"), end.alias("window_end")
    )


def is_31_day_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each manifest report date's month has 31 days."""
    d = F.col("report_date")
    return _manifest_dates(spark, tables_dir).select(
        d, dates.is_31_day_month(d).alias("has_31_days")
    )


def convert_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw date cell of the inputs, read as a date."""
    sources = [
        ("prior_report", "cih_date"),
        ("prior_report", "bounced_date"),
        ("payments_hybrid", "event_date"),
        ("cih_removal", "cih_date"),
        ("cih_removal", "date_of_request"),
        ("manual_reso", "override_date"),
        ("manual_unreso", "override_date"),
    ]
    raw = _distinct_text([_t(spark, tables_dir, t).select(F.col(c).alias("raw")) for t, c in sources])
    return raw.select("raw", dates.convert_to_date(F.col("raw")).alias("parsed"))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct hand-typed date text, parsed ISO, month-first or day-first."""
    sources = [
        ("cih_removal", "cih_date"),
        ("cih_removal", "date_of_request"),
        ("manual_reso", "override_date"),
        ("manual_unreso", "override_date"),
        ("cih", "transaction_date"),
    ]
    raw = _distinct_text([_t(spark, tables_dir, t).select(F.col(c).alias("raw")) for t, c in sources])
    return raw.select("raw", dates.parse_date(F.col("raw")).alias("parsed"))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month of every distinct normal-feed payment date."""
    d = F.col("payment_date")
    year, month = dates.date_parts(d)
    return (
        _t(spark, tables_dir, "payments_normal")
        .select(d)
        .where(d.isNotNull())
        .distinct()
        .select(d, year.alias("year"), month.alias("month"))
    )


def to_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct amount text of the CIH file and removals, read as money."""
    raw = _distinct_text(
        [
            _t(spark, tables_dir, "cih").select(F.col("cih_amount").alias("raw")),
            _t(spark, tables_dir, "cih_removal").select(F.col("cih_amount").alias("raw")),
        ]
    )
    return raw.select("raw", numbers.to_number(F.col("raw")).alias("value"))


def cast_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct hybrid event-date text read as an integer where numeric."""
    raw = _distinct_text([_t(spark, tables_dir, "payments_hybrid").select(F.col("event_date").alias("raw"))])
    return raw.select("raw", numbers.to_int(F.col("raw")).alias("as_int"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper, lower and trimmed forms of pool labels, CIH flags and CIH ids."""
    prior = _t(spark, tables_dir, "prior_report")
    raw = _distinct_text(
        [
            prior.select(F.col("colend_ratio").alias("raw")),
            prior.select(F.col("cih_flag").alias("raw")),
            _t(spark, tables_dir, "cih").select(F.col("contract_id").alias("raw")),
        ]
    )
    forms = text.normalize_text(F.col("raw"))
    return raw.select("raw", *[c.alias(n) for n, c in forms.items()])


def contains_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each distinct payment mode of both feeds marks an auto-debit."""
    modes = (
        _t(spark, tables_dir, "payments_normal")
        .select("payment_mode")
        .unionByName(_t(spark, tables_dir, "payments_hybrid").select("payment_mode"))
        .distinct()
    )
    return modes.select(
        "payment_mode", text.contains_text(F.col("payment_mode"), config.AUTO_DEBIT_MARKER).alias("has_nach")
    )


def in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each distinct collection category is deep."""
    cats = _t(spark, tables_dir, "prior_report").select("coll_cat").distinct()
    return cats.select("coll_cat", text.in_list(F.col("coll_cat"), config.DEEP_CATEGORIES).alias("is_deep"))


def dpd_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket label and ordinal of every distinct opening DPD."""
    d = F.col("opening_dpd")
    return (
        _t(spark, tables_dir, "prior_report")
        .select(d)
        .distinct()
        .select(d, buckets.dpd_bucket(d).alias("bucket"), buckets.bucket_index(d).alias("ordinal"))
    )


def bucket_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal of every distinct collection category label."""
    c = F.col("coll_cat")
    return (
        _t(spark, tables_dir, "prior_report")
        .select(c)
        .distinct()
        .select(c, buckets.bucket_ordinal(c).alias("ordinal"))
    )


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PAR late days with missing values read as zero."""
    return _t(spark, tables_dir, "par").select(
        "contract_id", F.coalesce(F.col("late_days"), F.lit(0)).alias("late_days_or_zero")
    )


def add_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instalment part of every normal payment; any missing part makes it missing."""
    pn = _t(spark, tables_dir, "payments_normal")
    emi, _ = payments.split_normal(pn)
    return pn.select("transaction_id", "contract_id", emi.alias("emi"))


# Projections of the prior report and control tabs ---------------------------


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen prior-report columns the job reads, in the job's order."""
    return _t(spark, tables_dir, "prior_report").select(
        "contract_id", "reso_status", "reso_rate", "opening_dpd", "current_dpd", "current_pos",
        "opening_pos", "emi_due", "installment_date", "coll_cat", "colend_ratio", "risk_cat",
        "cih_flag", "cih_date", "cih_amount", "cih_reso",
    )


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CIH removal tab with every column prefixed ``c_``."""
    df = _t(spark, tables_dir, "cih_removal")
    return df.select(*[F.col(c).alias(f"c_{c}") for c in df.columns])


def add_default_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled contracts with the override-reason column, null until set."""
    return delinquency.filter_pool(_t(spark, tables_dir, "prior_report")).select(
        "contract_id", F.lit(None).cast(StringType()).alias("cih_reso_reason")
    )


def conditional_update(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Pooled contracts' stale labels overwritten by the in-window manual lists.

    Writes 'reso' then 'unreso' where the contract is listed; the last write wins.
    """
    d = report_date_of(spark, report_date)
    pooled = stamp(delinquency.filter_pool(_t(spark, tables_dir, "prior_report")), [d])
    flags = corrections.manual_flags(
        _t(spark, tables_dir, "manual_reso"), _t(spark, tables_dir, "manual_unreso"), [d]
    )
    flagged = corrections.flag_manual_ids(pooled, flags)
    out = corrections.conditional_update(
        flagged,
        "cih_reso",
        [
            (F.col("on_manual_reso"), F.lit(config.MANUAL_RESO)),
            (F.col("on_manual_unreso"), F.lit(config.MANUAL_UNRESO)),
        ],
    )
    return out.select("contract_id", "cih_reso")


# Delinquency ------------------------------------------------------------------


def filter_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior-report contracts of the covered co-lending pools."""
    return delinquency.filter_pool(_t(spark, tables_dir, "prior_report"))


def filter_par_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PAR rows except single-space ageing cells."""
    return delinquency.filter_par_reported(_t(spark, tables_dir, "par"))


def sort_by_late_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PAR rows, most late first, nulls last."""
    return delinquency.sort_by_late_days(_t(spark, tables_dir, "par"))


def worst_dpd_per_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest reported late days per contract."""
    return delinquency.worst_dpd_per_contract(_t(spark, tables_dir, "par"))


def _pooled_with_dpd(spark: SparkSession, tables_dir: str, d: _dt.date) -> DataFrame:
    pooled = delinquency.filter_pool(_t(spark, tables_dir, "prior_report"))
    worst = delinquency.worst_dpd_per_contract(_t(spark, tables_dir, "par"))
    return stamp(delinquency.join_par_dpd(pooled, worst), [d])


def join_par_dpd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled contracts' current DPD from their worst PAR row, 0 if none."""
    d = report_date_of(spark)
    return _pooled_with_dpd(spark, tables_dir, d).select("contract_id", "current_dpd")


def project_month_end_dpd(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Pooled contracts' DPD projected to month end."""
    d = report_date_of(spark, report_date)
    projected = delinquency.project_month_end_dpd(_pooled_with_dpd(spark, tables_dir, d))
    return projected.select("contract_id", "opening_dpd", "current_dpd", "projected_dpd")


def _classified(spark: SparkSession, tables_dir: str, d: _dt.date) -> DataFrame:
    return delinquency.classify_contracts(
        _t(spark, tables_dir, "prior_report"), _t(spark, tables_dir, "par"), [d]
    )


def classify_resolution(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """RESO or UNRESO for each pooled contract."""
    d = report_date_of(spark, report_date)
    return _classified(spark, tables_dir, d).select("contract_id", "cih_reso")


def classify_roll(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Roll direction of each pooled contract."""
    d = report_date_of(spark, report_date)
    return _classified(spark, tables_dir, d).select("contract_id", "reso_rate")


def classify_contracts(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Current and projected DPD, resolution and roll of each pooled contract."""
    d = report_date_of(spark, report_date)
    return _classified(spark, tables_dir, d).select(
        "contract_id", "coll_cat", "risk_cat", "opening_dpd", "current_dpd", "projected_dpd",
        "cih_reso", "reso_rate",
    )


# Corrections ------------------------------------------------------------------


def prepare_cih(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """The day's CIH file at the report's keys and types, stamped with the date."""
    d = report_date_of(spark, report_date)
    return corrections.prepare_cih(_t(spark, tables_dir, "cih"), F.lit(d))


def _overlaid(spark: SparkSession, tables_dir: str, d: _dt.date) -> DataFrame:
    return corrections.overlay_cih(_classified(spark, tables_dir, d), _t(spark, tables_dir, "cih"))


def overlay_cih(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Classified contracts with the CIH file's flag, date and amount overlaid."""
    d = report_date_of(spark, report_date)
    return _overlaid(spark, tables_dir, d).select("contract_id", "cih_flag", "cih_date", "cih_amount")


def mark_cih(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Unresolved contracts holding cash in hand relabelled CIH."""
    d = report_date_of(spark, report_date)
    marked = corrections.mark_cih(_overlaid(spark, tables_dir, d))
    return marked.select("contract_id", "cih_flag", "cih_reso")


def _removed(spark: SparkSession, tables_dir: str, d: _dt.date) -> DataFrame:
    marked = corrections.mark_cih(_overlaid(spark, tables_dir, d))
    removals = corrections.windowed_removals(_t(spark, tables_dir, "cih_removal"), [d])
    return corrections.overlay_cih_removal(marked, removals)


def overlay_cih_removal(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Contracts with in-window CIH removals overlaid; labels untouched."""
    d = report_date_of(spark, report_date)
    return _removed(spark, tables_dir, d).select(
        "contract_id", "cih_flag", "cih_date", "cih_amount", "cih_reso"
    )


def _manual_flags(spark: SparkSession, tables_dir: str, d: _dt.date) -> DataFrame:
    return corrections.manual_flags(
        _t(spark, tables_dir, "manual_reso"), _t(spark, tables_dir, "manual_unreso"), [d]
    )


def flag_manual_ids(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Pooled contracts marked when on an in-window manual list."""
    d = report_date_of(spark, report_date)
    pooled = stamp(delinquency.filter_pool(_t(spark, tables_dir, "prior_report")), [d])
    flagged = corrections.flag_manual_ids(pooled, _manual_flags(spark, tables_dir, d))
    return flagged.select("contract_id", "on_manual_reso", "on_manual_unreso")


def _overridden(spark: SparkSession, tables_dir: str, d: _dt.date) -> DataFrame:
    flagged = corrections.flag_manual_ids(
        _removed(spark, tables_dir, d), _manual_flags(spark, tables_dir, d)
    )
    return corrections.apply_manual_overrides(flagged)


def apply_manual_overrides(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Manual resolved/unresolved labels forced, with the reason."""
    d = report_date_of(spark, report_date)
    return _overridden(spark, tables_dir, d).select("contract_id", "cih_reso", "cih_reso_reason")


def filter_bounce_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounces marked for addition to the report."""
    return corrections.filter_bounce_status(_t(spark, tables_dir, "bounces"))


def _new_bounces(spark: SparkSession, tables_dir: str) -> DataFrame:
    pooled = delinquency.filter_pool(_t(spark, tables_dir, "prior_report"))
    return corrections.new_bounced_contracts(_t(spark, tables_dir, "bounces"), pooled)


def new_bounced_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marked bounces absent from the pooled report."""
    return _new_bounces(spark, tables_dir)


def append_bounced_contracts(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Corrected contracts followed by id-only rows of new bounces."""
    d = report_date_of(spark, report_date)
    out = corrections.append_bounced_contracts(
        _overridden(spark, tables_dir, d), _new_bounces(spark, tables_dir), [d]
    )
    return out.select("contract_id", "cih_reso", "cih_reso_reason", "reso_rate")


def _corrected(spark: SparkSession, tables_dir: str, d: _dt.date) -> DataFrame:
    return report.corrected_contracts(load_inputs(spark, tables_dir), [d])


def correct_contracts(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Classified contracts after every correction, with new bounces appended."""
    d = report_date_of(spark, report_date)
    return _corrected(spark, tables_dir, d).drop(REPORT_DATE)


def final_status(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Published status of every corrected contract."""
    d = report_date_of(spark, report_date)
    out = _corrected(spark, tables_dir, d)
    return out.select("contract_id", "cih_reso", report.final_status(F.col("cih_reso")).alias("reso_status"))


def filter_month_window(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Hand-kept corrections dated inside the report's correction window."""
    d = report_date_of(spark, report_date)
    parts = [
        ("cih_removal", "cih_date"),
        ("manual_reso", "override_date"),
        ("manual_unreso", "override_date"),
    ]
    frames = [
        _t(spark, tables_dir, t).select(
            F.lit(t).alias("source"), "contract_id", dates.convert_to_date(F.col(c)).alias("date")
        )
        for t, c in parts
    ]
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return corrections.filter_month_window(out, "date", F.lit(d))


# Payments ---------------------------------------------------------------------


def filter_payments_from_month(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Normal payments dated in or after the report month."""
    d = report_date_of(spark, report_date)
    return payments.filter_payments_from_month(_t(spark, tables_dir, "payments_normal"), F.lit(d))


def filter_balance_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal payments except balance transfers."""
    return payments.filter_balance_transfers(_t(spark, tables_dir, "payments_normal"))


def filter_relief_narration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal payments except relief-fund credits."""
    return payments.filter_relief_narration(_t(spark, tables_dir, "payments_normal"))


def filter_transaction_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid ledger events that are transactions."""
    return payments.filter_transaction_events(_t(spark, tables_dir, "payments_hybrid"))


def _tagged_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    normal = payments.tag_old_payments(
        _t(spark, tables_dir, "payments_normal"),
        payments.distinct_keys(_t(spark, tables_dir, "old_payments_normal"), "transaction_id"),
        "transaction_id",
    )
    hybrid = payments.tag_old_payments(
        _t(spark, tables_dir, "payments_hybrid"),
        payments.distinct_keys(_t(spark, tables_dir, "old_payments_hybrid"), "narration"),
        "narration",
    )
    cols = [*PAYMENT_KEYS, "tagged"]
    return payments.normal_layout(normal).select(cols).unionByName(payments.hybrid_layout(hybrid).select(cols))


def tag_old_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment of both feeds, marked when an old-payment list names it."""
    return _tagged_all(spark, tables_dir)


def filter_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments of both feeds that the old-payment lists name."""
    return payments.filter_tagged(_tagged_all(spark, tables_dir))


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old-payment keys of each feed."""
    normal = payments.distinct_keys(_t(spark, tables_dir, "old_payments_normal"), "transaction_id")
    hybrid = payments.distinct_keys(_t(spark, tables_dir, "old_payments_hybrid"), "narration")
    return normal.select(F.lit(payments.NORMAL).alias("feed"), "key").unionByName(
        hybrid.select(F.lit(payments.HYBRID).alias("feed"), "key")
    )


def split_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instalment and penalty parts of every payment of both feeds."""
    return payments.split_payment(
        _t(spark, tables_dir, "payments_normal"), _t(spark, tables_dir, "payments_hybrid")
    )


def _judged(spark: SparkSession, tables_dir: str, d: _dt.date) -> DataFrame:
    filtered = payments.filtered_payments(
        _t(spark, tables_dir, "payments_normal"),
        _t(spark, tables_dir, "payments_hybrid"),
        _t(spark, tables_dir, "old_payments_normal"),
        _t(spark, tables_dir, "old_payments_hybrid"),
        F.lit(d),
    )
    enriched = payments.enrich_payments(filtered, _t(spark, tables_dir, "prior_report"))
    return payments.judge_payments(enriched)


def enrich_payments(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Filtered payments paired with their contract's prior-report fields."""
    d = report_date_of(spark, report_date)
    return _judged(spark, tables_dir, d).select(
        *PAYMENT_KEYS, "received_date", "coll_cat", "bounced_date", "has_cih_date"
    )


def days_before_bounce(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Days from each payment's receipt to its contract's bounce date."""
    d = report_date_of(spark, report_date)
    return _judged(spark, tables_dir, d).select(*PAYMENT_KEYS, "days_before_bounce")


def exclude_auto_debit(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Cheque and auto-debit payments on deep contracts without a CIH date."""
    d = report_date_of(spark, report_date)
    return _judged(spark, tables_dir, d).select(
        *PAYMENT_KEYS, "payment_mode", F.col("excluded_auto_debit").alias("excluded")
    )


def exclude_pre_bounce(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Payments on current contracts received before the bounce date."""
    d = report_date_of(spark, report_date)
    return _judged(spark, tables_dir, d).select(
        *PAYMENT_KEYS, F.col("excluded_pre_bounce").alias("excluded")
    )


def payment_eligibility(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Whether each filtered payment counts toward collections."""
    d = report_date_of(spark, report_date)
    return _judged(spark, tables_dir, d).select(*PAYMENT_KEYS, "coll_cat", "tagged", "eligible")


def _considered(spark: SparkSession, tables_dir: str, d: _dt.date) -> DataFrame:
    return _judged(spark, tables_dir, d).where(F.col("eligible") == "Y")


def filter_considered(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Counted payments with their instalment and penalty parts."""
    d = report_date_of(spark, report_date)
    return _considered(spark, tables_dir, d).select(*PAYMENT_KEYS, "emi", "lpp")


def _feed_totals(spark: SparkSession, tables_dir: str, report_date) -> DataFrame:
    """Counted totals per contract and feed; payments are summed before they are shuffled by contract."""
    d = report_date_of(spark, report_date)
    return report.report_collections(load_inputs(spark, tables_dir), [d], per_feed=True)


def sum_normal_payments(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Counted normal-feed totals per contract."""
    totals = _feed_totals(spark, tables_dir, report_date).where(F.col("feed") == payments.NORMAL)
    return totals.select("contract_id", "emi_collected", "lpp_collected")


def sum_hybrid_payments(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Counted hybrid-feed instalment totals per contract."""
    totals = _feed_totals(spark, tables_dir, report_date).where(F.col("feed") == payments.HYBRID)
    return totals.select("contract_id", "emi_collected")


def union_by_name(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Per-feed totals stacked by column name; hybrid rows have no penalty."""
    normal = sum_normal_payments(spark, tables_dir, report_date).withColumn("feed", F.lit(payments.NORMAL))
    hybrid = sum_hybrid_payments(spark, tables_dir, report_date).withColumn("feed", F.lit(payments.HYBRID))
    return normal.unionByName(hybrid, allowMissingColumns=True).select(
        "feed", "contract_id", "emi_collected", "lpp_collected"
    )


def combine_collections(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Eligible instalment and penalty totals per contract across both feeds."""
    d = report_date_of(spark, report_date)
    return report.report_collections(load_inputs(spark, tables_dir), [d]).drop(payments.MONTH)


def attach_collections(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Every corrected report row with its contract's totals."""
    d = report_date_of(spark, report_date)
    out = report.contracts_with_collections(load_inputs(spark, tables_dir), [d])
    return out.select("contract_id", "emi_collected", "lpp_collected")


# The report -------------------------------------------------------------------


def report_rows(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """The 19-column daily report computed straight from the tables."""
    d = report_date_of(spark, report_date)
    return report.daily_report(load_inputs(spark, tables_dir), [d]).select(*REPORT_COLUMNS)


def collections_by_bucket(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Contracts, outstanding, dues and collections per category and status."""
    d = report_date_of(spark, report_date)
    return summaries.collections_by_bucket(report.daily_report(load_inputs(spark, tables_dir), [d]))


def roll_matrix(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Contracts and outstanding per opening bucket, projected bucket and roll."""
    d = report_date_of(spark, report_date)
    return summaries.roll_matrix(report.corrected_contracts(load_inputs(spark, tables_dir), [d]))


def report_diff(
    spark: SparkSession, tables_dir: str, before: str = "2024-06-22", after: str = "2024-06-23"
) -> DataFrame:
    """What changed for each contract between two published report dates."""
    published = spark.read.parquet(table_path(tables_dir, "published_reports"))
    return history.report_diff(published, _dt.date.fromisoformat(before), _dt.date.fromisoformat(after))


def status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's unbroken spells of one resolution status over all published reports."""
    return history.status_history(spark.read.parquet(table_path(tables_dir, "published_reports")))


def forecast_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts and principal that each bucket is expected to hold, daily up to the month's end."""
    return forecasts.forecast_buckets(spark.read.parquet(table_path(tables_dir, "published_reports")))


def bounce_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bounced contract's bounced money that is still open, and since when."""
    names = ("bounces", "payments_normal", "payments_hybrid")
    return recovery.bounce_recovery(*(_t(spark, tables_dir, n) for n in names))


def reconcile_collections(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """All money in both payment feeds by what becomes of it."""
    d = report_date_of(spark, report_date)
    return audits.reconcile_collections(load_inputs(spark, tables_dir), F.lit(d))


def audit_corrections(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Whether each correction of the day took effect and, if not, why."""
    d = report_date_of(spark, report_date)
    return audits.audit_corrections(load_inputs(spark, tables_dir), F.lit(d))


def payment_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments by their contract's state in the published reports before and after them."""
    published = spark.read.parquet(table_path(tables_dir, "published_reports"))
    return receipts.payment_effect(_t(spark, tables_dir, "payments_normal"), _t(spark, tables_dir, "payments_hybrid"), published)


def double_booked_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts booked in both payment feeds, files that landed during the day included."""
    feeds = []
    for feed in ("normal", "hybrid"):
        landed = receipts.newest_landings(spark.read.parquet(table_path(tables_dir, f"landed_{feed}")))
        feeds.append(_t(spark, tables_dir, f"payments_{feed}").unionByName(landed))
    return receipts.double_booked_payments(*feeds)


def overstated_collections(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """Contracts whose published collections repeated input rows inflate, and by how much."""
    d = report_date_of(spark, report_date)
    return receipts.overstated_collections(load_inputs(spark, tables_dir), report_rows(spark, tables_dir, d), F.lit(d))


def order_report(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """The daily report in ascending contract id order, as exported."""
    return report_rows(spark, tables_dir, report_date).orderBy("contract_id")


def first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first manifest row of each report date by sheet position."""
    return manifest_source.first_match(_t(spark, tables_dir, "run_manifest"))


def resolve_run_inputs(spark: SparkSession, tables_dir: str, report_date=None) -> DataFrame:
    """The manifest row of the report date; fails when there is none."""
    d = report_date_of(spark, report_date)
    manifest = _t(spark, tables_dir, "run_manifest")
    manifest_source.resolve_run_inputs(manifest, d)
    return manifest_source.first_match(manifest_source.rows_for_date(manifest, d))
