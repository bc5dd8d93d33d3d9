"""Assembly of the published daily report."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanroll import config
from loanroll.functions.numbers import MONEY
from loanroll.operators.corrections import (
    DATE_AS_WRITTEN,
    apply_corrections,
    bounced_rows,
    correct_contracts,
    filter_bounce_status,
)
from loanroll.operators.dating import REPORT_DATE, hashed_if_many, month_starts
from loanroll.operators.delinquency import classify_contracts, filter_pool, in_pool
from loanroll.operators.payments import MONTH, collections_by_month
from loanroll.schemas import CORRECTED_COLUMNS, INPUTS, REPORT_COLUMNS


@dataclass(frozen=True)
class LoanInputs:
    """The day's inputs in their canonical schemas."""

    prior_report: DataFrame
    par: DataFrame
    payments_normal: DataFrame
    payments_hybrid: DataFrame
    old_payments_normal: DataFrame
    old_payments_hybrid: DataFrame
    cih: DataFrame
    cih_removal: DataFrame
    manual_reso: DataFrame
    manual_unreso: DataFrame
    bounces: DataFrame


def final_status(cih_reso):
    """Published status: CIH counts as unresolved; anything else is unchanged."""
    return F.when(cih_reso == config.CIH, F.lit(config.UNRESO)).otherwise(cih_reso)


def attach_collections(
    contracts: DataFrame, totals: DataFrame, months: Sequence[_dt.date]
) -> DataFrame:
    """Give every row its contract's totals for its report month, or 0.

    Totals of contracts without a row are dropped. The join key is the
    contract id alone, so rows already partitioned by contract (as the
    classified contracts are, after the PAR join) are not shuffled again:
    with one report month the totals are that month's; with several, each
    contract's totals become a map from month to totals, one entry per month.
    """
    if len(months) == 1:
        right = totals.where(F.col(MONTH) == F.lit(months[0])).select(
            F.col("contract_id").alias("_t_contract_id"), "emi_collected", "lpp_collected"
        )
        joined = contracts.join(right, F.col("contract_id") == F.col("_t_contract_id"), "left")
    else:
        per_month = F.struct("emi_collected", "lpp_collected")
        right = totals.groupBy(F.col("contract_id").alias("_t_contract_id")).agg(
            F.map_from_entries(F.collect_list(F.struct(F.col(MONTH), per_month))).alias("_t_by_month")
        )
        joined = contracts.join(hashed_if_many(right, months), F.col("contract_id") == F.col("_t_contract_id"), "left")
        hit = F.element_at(F.col("_t_by_month"), F.trunc(F.col(REPORT_DATE), "month"))
        joined = joined.withColumns(
            {"emi_collected": hit["emi_collected"], "lpp_collected": hit["lpp_collected"]}
        ).drop("_t_by_month")
    return joined.drop("_t_contract_id").withColumns(
        {
            "emi_collected": F.coalesce(F.col("emi_collected"), F.lit(0).cast(MONEY)),
            "lpp_collected": F.coalesce(F.col("lpp_collected"), F.lit(0).cast(MONEY)),
        }
    )


def corrected_contracts(inputs: LoanInputs, dates: Sequence[_dt.date]) -> DataFrame:
    """Classified and corrected contracts plus appended bounces, with ``report_date``."""
    classified = classify_contracts(inputs.prior_report, inputs.par, dates)
    corrected = correct_contracts(
        classified,
        filter_pool(inputs.prior_report),
        inputs.cih,
        inputs.cih_removal,
        inputs.manual_reso,
        inputs.manual_unreso,
        inputs.bounces,
        dates,
    )
    return corrected.select(*CORRECTED_COLUMNS, REPORT_DATE)


def report_collections(inputs: LoanInputs, dates: Sequence[_dt.date], per_feed: bool = False) -> DataFrame:
    return collections_by_month(
        inputs.prior_report,
        inputs.payments_normal,
        inputs.payments_hybrid,
        inputs.old_payments_normal,
        inputs.old_payments_hybrid,
        month_starts(dates),
        per_feed,
    )


def contracts_with_collections(inputs: LoanInputs, dates: Sequence[_dt.date]) -> DataFrame:
    """Corrected contracts and appended bounce rows, each with its totals.

    Totals are attached to the corrected contracts and to the bounce rows
    separately and the two are stacked afterwards, so the contracts keep the
    partitioning of the PAR join through the totals join.
    """
    months = month_starts(dates)
    totals = report_collections(inputs, dates)
    classified = classify_contracts(inputs.prior_report, inputs.par, dates)
    corrected = apply_corrections(
        classified,
        inputs.cih,
        inputs.cih_removal,
        inputs.manual_reso,
        inputs.manual_unreso,
        dates,
    ).select(*CORRECTED_COLUMNS, REPORT_DATE)
    bounced = bounced_rows(inputs.bounces, filter_pool(inputs.prior_report), dates)
    return attach_collections(corrected, totals, months).unionByName(
        attach_collections(bounced, totals, months), allowMissingColumns=True
    )


def daily_report(inputs: LoanInputs, dates: Sequence[_dt.date]) -> DataFrame:
    """The 19-column report for each date in ``dates``, plus ``report_date``.

    Repeated rows and repeated contract ids are kept; each takes its
    contract's full totals.
    """
    with_totals = contracts_with_collections(inputs, dates)
    published = with_totals.withColumn("reso_status", final_status(F.col("cih_reso")))
    return published.select(*REPORT_COLUMNS, REPORT_DATE)


def next_prior_report(inputs: LoanInputs, date: _dt.date) -> DataFrame:
    """The prior report that the next day's run starts from.

    It holds the day's corrected contracts with their published status, the prior rows
    outside the covered pools as they are (payments are judged by them too), and the newly
    bounced contracts that no prior row names, with their bounce date. So no contract of
    the prior report is lost. Dates that a row has from the prior report stay as written
    there; new ones are written as ``yyyy-MM-dd``. Repeated rows stay.
    """
    columns = INPUTS["prior_report"].fieldNames()
    prior = inputs.prior_report
    classified = classify_contracts(prior.withColumn(DATE_AS_WRITTEN, F.col("cih_date")), inputs.par, [date])
    corrected = apply_corrections(
        classified, inputs.cih, inputs.cih_removal, inputs.manual_reso, inputs.manual_unreso, [date]
    ).withColumns(
        {
            "reso_status": final_status(F.col("cih_reso")),
            "cih_date": F.coalesce(DATE_AS_WRITTEN, F.col("cih_date").cast("string")),
        }
    )
    outside = prior.where(~in_pool())
    bounced = (
        filter_bounce_status(inputs.bounces)
        .join(prior.select("contract_id").distinct(), "contract_id", "left_anti")
        .select("contract_id", F.col("bounce_date").cast("string").alias("bounced_date"))
    )
    return (
        corrected.select(columns)
        .unionByName(outside.select(columns))
        .unionByName(bounced, allowMissingColumns=True)
    )
