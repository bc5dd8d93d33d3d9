"""A backfill over many dates equals each date's report built on its own."""

from __future__ import annotations

from loanroll.operators.dating import REPORT_DATE
from loanroll.operators.report import daily_report
from loanroll.plans import daily, queries
from tests.conftest import day

DATES = ["2024-06-24", "2024-06-30", "2024-07-01", "2024-07-24"]


def test_backfill_covers_every_manifest_date_and_reruns_in_place(spark, tmp_path, tables):
    out = str(tmp_path / "all-dates")
    inputs = queries.load_inputs(spark, tables)
    m = queries._t(spark, tables, "run_manifest")
    first = daily.backfill_report(spark, inputs, m, out)
    listed = {r[0] for r in m.selectExpr("to_date(drr_for_date)").distinct().collect()}
    counts = {r[0]: r[1] for r in first.groupBy(REPORT_DATE).count().collect()}
    assert set(counts) == listed
    again = daily.backfill_report(spark, inputs, m, out, dates=[day("2024-07-01")])
    assert again.count() == counts[day("2024-07-01")]
    assert spark.read.parquet(out).count() == sum(counts.values())


def test_many_dates_are_neither_shuffled_nor_sorted(spark, tables):
    # As on a large book, where the hand-kept lists are too large to broadcast. Above the
    # generator that stamps contracts with dates, every other join side is narrow.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = daily_report(queries.load_inputs(spark, tables), [day(d) for d in DATES])
        plan = report._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stamped = next(i for i, line in enumerate(plan) if "Generate explode" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above, at = [], depth(plan[stamped])
    for line in reversed(plan[:stamped]):
        if depth(line) < at:
            above.append(line)
            at = depth(line)
    assert sum("ShuffledHashJoin" in line for line in above) == 4
    assert not [line for line in above if "Exchange" in line or "Sort " in line or "SortMergeJoin" in line]
