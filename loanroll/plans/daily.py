"""The daily job and its backfill.

``run_daily_report`` is what a scheduler runs each morning: it looks up the
report date in the run manifest, reads that day's inputs from the listed
locations, builds the report and publishes it as the date's partition.
``backfill_report`` rebuilds every date the manifest lists from one set of
inputs in a single Spark job. ``restate_reports`` brings written reports up to
date after late corrections.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanroll.operators import late_corrections
from loanroll.operators.dating import REPORT_DATE, report_dates
from loanroll.operators.report import LoanInputs, daily_report, next_prior_report
from loanroll.sources import manifest as manifest_source
from loanroll.sources.dispatch import read_by_extension
from loanroll.sources.report_store import read_report, write_prior_report, write_report
from loanroll.sources.tables import read_parquet_table


def load_run_inputs(spark: SparkSession, locations: dict[str, str], sheets: dict[str, str] | None = None) -> LoanInputs:
    """Every input read from its location with the reader its suffix names.

    ``sheets`` maps inputs to workbook sheets that aren't the usual ones.
    """
    names = LoanInputs.__dataclass_fields__
    return LoanInputs(**{n: read_by_extension(spark, locations[n], n, (sheets or {}).get(n)) for n in names})


def run_daily_report(
    spark: SparkSession,
    manifest: DataFrame,
    report_date: _dt.date | str,
    output_path: str,
    control_dir: str,
    inputs_root: str | None = None,
    control_suffix: str = "parquet",
    sheets: dict[str, str] | None = None,
) -> DataFrame:
    """Build and publish one date's report; return its partition read back.

    The returned rows carry ``report_date``. The hand-kept lists lie in
    ``control_dir`` as Parquet, or as exported tabs with a ``control_suffix``
    of ``csv``. ``sheets`` names workbook sheets that change from day to day,
    such as that of ``payments_normal``.

    Fails when the manifest has no row for the date, when an input lacks a
    required column, when the report would be empty, or when the write fails.
    Only the date's partition is replaced.
    """
    (d,) = report_dates(report_date)
    row = manifest_source.resolve_run_inputs(manifest, d)
    locations = manifest_source.run_locations(row, inputs_root, control_dir, control_suffix)
    report = daily_report(load_run_inputs(spark, locations, sheets), [d])
    write_report(report, output_path, [d])
    return read_report(spark, output_path, [d])


def carry_forward(
    spark: SparkSession, inputs: LoanInputs, report_date: _dt.date | str, path: str, next_date: _dt.date | str | None = None
) -> DataFrame:
    """Write the prior report of the next run from a day's inputs; return it read back.

    The next run is that of ``next_date``, the day after ``report_date`` if not given. Its
    manifest row lists ``prior_report_location(path, next_date)``. A rerun replaces
    exactly that prior report.
    """
    (d,) = report_dates(report_date)
    (following,) = report_dates(next_date or d + _dt.timedelta(days=1))
    location = write_prior_report(next_prior_report(inputs, d), path, following)
    return read_parquet_table(spark, location, "prior_report")


def backfill_report(
    spark: SparkSession,
    inputs: LoanInputs,
    manifest: DataFrame,
    output_path: str,
    dates: Sequence[_dt.date] | None = None,
) -> DataFrame:
    """Rebuild the report for every valid manifest date (or ``dates``) at once.

    The date list is bounded by the manifest, one row per report date, and is
    the only thing collected to the driver. Each date becomes its own
    partition; a rerun replaces exactly the dates it covers.
    """
    if dates is None:
        dates = [r["report_date"] for r in manifest_source.valid_report_dates(manifest).collect()]
    dates = report_dates(dates)
    write_report(daily_report(inputs, dates), output_path, dates)
    return read_report(spark, output_path, dates)


def restate_reports(
    spark: SparkSession, inputs: LoanInputs, corrections: DataFrame, output_path: str, changes_path: str
) -> DataFrame:
    """Apply late corrections to the reports under ``output_path``; return the rows that changed.

    ``inputs`` are those that the reports were built from, without the corrections. Only
    the contracts that a correction names are built again, for the written dates whose window holds
    one. The changes are written to ``changes_path`` first. Then each
    date with a change gets its partition anew: the rows of all other contracts as they
    are, and the named contracts' new rows. Other partitions aren't touched. Since nothing
    is derived from rows that the run itself replaces, a rerun after a stop gives the same
    changes and partitions.
    """
    written = [r[0] for r in spark.read.parquet(output_path).select(REPORT_DATE).distinct().collect()]
    dates = late_corrections.reachable_dates(corrections, sorted(written))
    ids = late_corrections.corrected_ids(corrections)
    concerned = late_corrections.only_contracts(inputs, ids)
    # Without a date in reach nothing changes, and any date gives the empty list its columns.
    before = daily_report(concerned, dates or written[:1]).persist()
    after = daily_report(late_corrections.with_late_corrections(concerned, corrections), dates or written[:1]).persist()
    try:
        late_corrections.row_changes(before, after).write.mode("overwrite").parquet(changes_path)
        changes = spark.read.parquet(changes_path)
        changed = sorted(r[0] for r in changes.select(REPORT_DATE).distinct().collect())
        if changed:
            others = read_report(spark, output_path, changed).join(ids, "contract_id", "left_anti")
            write_report(others.unionByName(after.where(F.col(REPORT_DATE).isin(changed))), output_path, changed, stored=True)
    finally:
        before.unpersist()
        after.unpersist()
    return changes
