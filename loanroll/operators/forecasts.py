"""Forecasts from the moves of contracts between published reports."""

from __future__ import annotations

import calendar
import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanroll import config
from loanroll.functions.buckets import bucket_index

LEFT = "left"
FORECAST = "forecast_date date, bucket string, contracts double, principal double"


def forecast_buckets(published: DataFrame) -> DataFrame:
    """Expected contracts and principal of each delinquency bucket, daily up to the month's end.

    A contract's bucket on a date is that of its largest ``current_dpd``; rows
    without one don't count. The chance of a daily move is its share of all
    moves from a bucket, over every two published dates that are one day apart.
    Contracts missing from the second date move to ``left`` and stay there, and
    a bucket without any move keeps its contracts. The forecast starts from the
    latest report. An empty table gives no rows.

    Only counts per pair of buckets reach the driver, where a day's chances are applied.
    """
    spark = published.sparkSession
    dates = {r.report_date for r in published.select("report_date").distinct().collect()}
    if not dates:
        return spark.createDataFrame([], FORECAST)
    latest = max(dates)
    states = (
        published.groupBy("contract_id", "report_date")
        .agg(bucket_index(F.max("current_dpd")).alias("state"), F.max("current_pos").alias("principal"))
        .where("state is not null")
    )
    size = len(config.BUCKET_LABELS) + 1
    following = Window.partitionBy("contract_id").orderBy("report_date")
    came_back = F.lead("report_date").over(following) == F.date_add("report_date", 1)
    moves = states.select(
        "report_date", "state", F.when(came_back, F.lead("state").over(following)).otherwise(size - 1).alias("next")
    )
    followed = [d for d in dates if d + _dt.timedelta(days=1) in dates]
    chances = np.zeros((size, size))
    for r in moves.where(F.col("report_date").isin(followed)).groupBy("state", "next").count().collect():
        chances[r.state, r.next] = r["count"]
    for state, row in enumerate(chances):
        if row.any():
            row /= row.sum()
        else:
            row[state] = 1.0
    held = np.zeros((2, size))
    start = states.where(F.col("report_date") == latest).groupBy("state")
    for r in start.agg(F.count("*").alias("n"), F.coalesce(F.sum("principal"), F.lit(0)).alias("p")).collect():
        held[:, r.state] = r.n, float(r.p)
    rows = []
    for day in range(latest.day, calendar.monthrange(latest.year, latest.month)[1] + 1):
        for bucket, contracts, principal in zip([*config.BUCKET_LABELS, LEFT], *held.tolist()):
            rows.append((latest.replace(day=day), bucket, contracts, principal))
        held = held @ chances
    return spark.createDataFrame(rows, FORECAST)
