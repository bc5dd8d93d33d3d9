"""Corrections that come in after the reports were written.

Someone adds a row to a hand-kept list, or withdraws one, when the reports that
the list corrects are already out. These steps bring the lists up to date, tell
which contracts and report dates can change, and compare the reports before and
after.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanroll.functions.dates import convert_to_date, in_month_window
from loanroll.operators.dating import REPORT_DATE, stamp
from loanroll.operators.report import LoanInputs

#: Hand-kept lists and their date columns.
LISTS = {"cih_removal": "cih_date", "manual_reso": "override_date", "manual_unreso": "override_date"}
ADD, WITHDRAW = "add", "withdraw"

#: Inputs with rows of single contracts; a contract's report rows depend on no other rows of them.
PER_CONTRACT = ("prior_report", "par", "payments_normal", "payments_hybrid", "bounces")


def corrected_list(rows: DataFrame, corrections: DataFrame, name: str) -> DataFrame:
    """The hand-kept list ``name`` after the corrections, applied in the order of ``correction_no``.

    A withdrawal removes the rows of its contract and date, both compared as written, that
    are there when its turn comes. So a row goes if the last withdrawal of its key comes
    after it, and the corrections need not be applied one by one.
    """
    date = LISTS[name]
    own = corrections.where(F.col("list_name") == name)
    added = own.where(F.col("action") == ADD).withColumnRenamed("correction_date", date)
    filled = [c for c in rows.columns if c in added.columns]
    withdrawn = (
        own.where(F.col("action") == WITHDRAW)
        .groupBy(F.col("contract_id").alias("_contract_id"), F.col("correction_date").alias("_date"))
        .agg(F.max("correction_no").alias("_withdrawn"))
    )
    listed = rows.unionByName(added.select("correction_no", *filled), allowMissingColumns=True)
    same_row = F.col("contract_id").eqNullSafe(F.col("_contract_id")) & F.col(date).eqNullSafe(F.col("_date"))
    # Rows without a number were on the list before the first correction.
    gone = F.col("correction_no").isNull() | (F.col("correction_no") < F.col("_withdrawn"))
    return listed.join(withdrawn, same_row & gone, "left_anti").select(rows.columns)


def with_late_corrections(inputs: LoanInputs, corrections: DataFrame) -> LoanInputs:
    """The inputs with all hand-kept lists brought up to date."""
    return replace(inputs, **{name: corrected_list(getattr(inputs, name), corrections, name) for name in LISTS})


def corrected_ids(corrections: DataFrame) -> DataFrame:
    """Contracts that the corrections name, each once."""
    return corrections.where(F.col("list_name").isin(*LISTS)).where("contract_id is not null").select("contract_id").distinct()


def reachable_dates(corrections: DataFrame, dates: Sequence[_dt.date]) -> list[_dt.date]:
    """Those of the report dates whose correction window holds the date of any correction."""
    dated = corrections.where(F.col("list_name").isin(*LISTS)).select(convert_to_date(F.col("correction_date")).alias("_date")).distinct()
    reached = stamp(dated, dates, keep=lambda d: in_month_window(F.col("_date"), d))
    return sorted(r[0] for r in reached.select(REPORT_DATE).distinct().collect())


def only_contracts(inputs: LoanInputs, ids: DataFrame) -> LoanInputs:
    """The inputs cut down to some contracts; their report rows stay the same."""
    return replace(
        inputs, **{name: getattr(inputs, name).join(ids, "contract_id", "left_semi") for name in PER_CONTRACT}
    )


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one of two reports holds, repeats counted, with ``change``: removed or added."""
    removed = before.exceptAll(after).select(F.lit("removed").alias("change"), "*")
    return removed.unionByName(after.exceptAll(before).select(F.lit("added").alias("change"), "*"))
