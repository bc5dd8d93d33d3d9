"""The published report as a Parquet dataset partitioned by report date.

Each run replaces only its own dates: the write uses dynamic partition
overwrite, so partitions of other dates are untouched, and Spark's commit
protocol stages the files and publishes them at job commit. A run stopped
midway therefore leaves the previous partition in place, and a rerun gives
the same partition.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanroll.operators.dating import REPORT_DATE
from loanroll.schemas import REPORT_COLUMNS
from loanroll.sources.folders import remove_folder


#: Dates whose files a task keeps open at once; it sorts the rows of any further ones.
OPEN_DATES = 100
#: Bytes that a task holds for each open file.
HELD_BYTES = 4 << 20

#: Partition column of the prior reports, one per run.
PRIOR = "prior_report_of"


class EmptyReportError(RuntimeError):
    """A report with no rows would leave a stale partition in place."""


def _staging_folder(spark: SparkSession) -> str | None:
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        return None
    return f"{base.rstrip('/')}/report-staging/{uuid.uuid4().hex}"


def write_report(report: DataFrame, path: str, dates: Sequence[_dt.date], stored: bool = False) -> None:
    """Write ``report`` (with ``report_date``) as one partition per date.

    Raises ``EmptyReportError`` before writing when a date has no rows, since
    an empty dynamic overwrite would silently keep the old partition. Write
    failures propagate.

    When the session has a checkpoint folder, the report is first written
    there as a Parquet table and read back: the plan is computed once, its
    lineage is cut (a lost executor re-reads the staged files instead of
    recomputing the joins), and the per-date counts read one column of the
    staged files. The staging folder is removed once the report is published
    or rejected. Without a checkpoint folder the report is cached instead. Reports
    whose rows are ``stored`` already, be it in the partitions that they replace, are
    neither staged nor cached.

    Rows keep their partitioning and are written by all tasks in parallel. With several
    dates, each task keeps a file open for every date, so rows are neither shuffled nor
    sorted to reach their partition.
    """
    spark = report.sparkSession
    report = report.select(*REPORT_COLUMNS, REPORT_DATE)
    staging = None if stored else _staging_folder(spark)
    try:
        if stored:
            pass
        elif staging is None:
            report = report.persist()
        else:
            report.write.parquet(staging)
            report = spark.read.parquet(staging)
        counts = {
            r[REPORT_DATE]: r["rows"]
            for r in report.groupBy(REPORT_DATE).agg(F.count(F.lit(1)).alias("rows")).collect()
        }
        empty = [d.isoformat() for d in dates if not counts.get(d)]
        if empty:
            raise EmptyReportError(f"no report rows for {', '.join(empty)}; nothing written")
        writer = report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(REPORT_DATE)
        if len(dates) == 1:
            writer.parquet(path)
        else:
            with _open_files(spark, OPEN_DATES):
                writer.option("parquet.block.size", HELD_BYTES).parquet(path)
    finally:
        if staging is not None:
            remove_folder(spark, staging)
        elif not stored:
            report.unpersist()


@contextmanager
def _open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Lets each writing task keep so many files open, instead of sorting its rows by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def prior_report_location(path: str, run_date: _dt.date) -> str:
    """Where ``write_prior_report`` puts the prior report of a run; the run manifest can list it."""
    return f"{path.rstrip('/')}/{PRIOR}={run_date.isoformat()}.parquet"


def write_prior_report(prior: DataFrame, path: str, run_date: _dt.date) -> str:
    """Write the prior report that the run of ``run_date`` reads; return its location.

    Each run has a partition of its own under ``path``, named so that its location ends in
    ``.parquet``. A rerun replaces that partition only, and a stopped one leaves it as it
    was.
    """
    (
        prior.withColumn(PRIOR, F.lit(f"{run_date.isoformat()}.parquet"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PRIOR)
        .parquet(path)
    )
    return prior_report_location(path, run_date)


def read_report(spark: SparkSession, path: str, dates: Sequence[_dt.date]) -> DataFrame:
    """The partitions of ``dates`` read back, with ``report_date`` as a column."""
    df = spark.read.parquet(path)
    return df.where(F.col(REPORT_DATE).isin(list(dates))).select(*REPORT_COLUMNS, REPORT_DATE)
