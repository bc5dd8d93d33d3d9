"""Intraday running collection totals over payment files as they land.

Payment exports arrive through the day in landing folders, one per feed. This
job keeps each contract's eligible instalment and penalty totals for the
report month up to date as files land, with the same rules as the daily
report: the feed filters, old-payment tags and the payment judgement against
the contract's rows in the prior report, which are static for the day.

The stream only tags payments and sums them by what decides whether they
count: contract, received date, mode class and tag. A contract with a large
share of all payments shrinks to a few rows per task before any shuffle, and
the state grows with those sums, not with the payments. Every trigger then
judges the sums against the prior report, as the daily report does, and
publishes the complete totals in a folder of its own. Readers take the newest
complete folder, so they never see totals half written. A micro-batch that is
replayed after a failure writes its own folder again.
"""

from __future__ import annotations

import datetime as _dt
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanroll.operators import payments
from loanroll.schemas import INPUTS
from loanroll.sources.folders import complete_folders, remove_folder
from loanroll.sources.tables import conform

BATCH = "batch-"
#: Published totals that stay for readers that have just opened them.
KEPT_TOTALS = 3


def read_payment_stream(
    spark: SparkSession,
    path: str,
    name: str,
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming read of Parquet payment files of input ``name`` under ``path``.

    ``path`` is a landing folder or a glob; ``base_path`` is its folder when
    ``path`` is a glob of files. Files are read with the input's declared
    schema, so the stream never infers one.
    """
    reader = spark.readStream.schema(INPUTS[name])
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(path), name)


def running_sums(
    payments_normal: DataFrame,
    payments_hybrid: DataFrame,
    old_payments_normal: DataFrame,
    old_payments_hybrid: DataFrame,
    report_date: _dt.date,
) -> DataFrame:
    """Payments of both feeds for ``report_date``, tagged and summed until they can be judged.

    Works on streaming or static payments.
    """
    tagged = payments.filtered_payments(
        payments_normal, payments_hybrid, old_payments_normal, old_payments_hybrid, F.lit(report_date)
    )
    return payments.sums_to_judge(tagged)


def start_running_collections(
    sums: DataFrame,
    prior_report: DataFrame,
    output_path: str,
    checkpoint_location: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish the totals of ``running_sums`` rows under ``output_path``, one folder per trigger.

    With ``available_now`` the query processes every file present and stops;
    otherwise it runs on ``processing_time`` triggers (default as fast as
    files arrive). The checkpoint folder holds the offsets and the state
    store, so a restarted query resumes where it stopped. A new checkpoint
    folder counts triggers from the start and needs a new output path. Of the folders that
    this run published, the last ``KEPT_TOTALS`` stay.
    """
    published = deque()

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output_path}/{BATCH}{batch_id:012d}"
        payments.judged_totals(batch, prior_report).write.mode("overwrite").parquet(folder)
        if folder not in published:
            published.append(folder)
        if len(published) > KEPT_TOTALS:
            remove_folder(sums.sparkSession, published.popleft())

    writer = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_location)
        .queryName("running_collections")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_running_collections(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest complete totals (``contract_id``, ``emi_collected``, ``lpp_collected``)."""
    return spark.read.parquet(max(complete_folders(spark, f"{output_path}/{BATCH}*")))
