"""The bucket forecast against a plain count over the same rows."""

from __future__ import annotations

import datetime as _dt
from collections import Counter, defaultdict

import pytest

from loanroll import config
from loanroll.operators.forecasts import forecast_buckets

SCHEMA = "contract_id string, report_date date, current_dpd int, current_pos decimal(18,2)"


def by_hand(rows) -> dict:
    labels = [*config.BUCKET_LABELS, "left"]
    worst, principal = {}, defaultdict(float)
    for contract, date, dpd, pos in rows:
        if dpd is not None:
            worst[contract, date] = max(dpd, worst.get((contract, date), dpd))
        principal[contract, date] = max(float(pos or 0), principal[contract, date])
    state = {k: labels[0 if d == 0 else min(7, (d + 29) // 30)] for k, d in worst.items() if d >= 0}
    dates, day = {r[1] for r in rows}, _dt.timedelta(days=1)
    moves = defaultdict(Counter)
    for (contract, date), label in state.items():
        if date + day in dates:
            moves[label][state.get((contract, date + day), "left")] += 1
    date = max(dates)
    held = {label: [0.0, 0.0] for label in labels}
    for (contract, on), label in state.items():
        if on == date:
            held[label][0] += 1
            held[label][1] += principal[contract, on]
    found, month = {}, date.month
    while date.month == month:
        found |= {(date, label): tuple(v) for label, v in held.items()}
        after = {label: [0.0, 0.0] for label in labels}
        for label, values in held.items():
            ways = moves[label] if label != "left" and moves[label] else {label: 1}
            for to, n in ways.items():
                for i in (0, 1):
                    after[to][i] += values[i] * n / sum(ways.values())
        held, date = after, date + day
    return found


def check(published):
    rows = [tuple(r) for r in published.select("contract_id", "report_date", "current_dpd", "current_pos").collect()]
    found = {(r.forecast_date, r.bucket): (r.contracts, r.principal) for r in forecast_buckets(published).collect()}
    expected = by_hand(rows)
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-9, abs=1e-6)


def test_forecast_on_made_up_rows(spark):
    d = lambda n: _dt.date(2024, 6, n)
    rows = [
        ("a", d(25), 0, 10), ("a", d(26), 5, 10), ("a", d(28), 31, 10), ("b", d(25), 0, None), ("b", d(25), 40, 7),
        ("b", d(26), None, 7), ("c", d(25), -1, 1), ("c", d(26), 0, 1), ("c", d(28), 0, None), ("e", d(28), 181, 3),
        ("e", d(28), 181, 3), ("f", d(28), None, 100), ("g", d(26), 0, 5), ("g", d(27), None, 5),
    ]
    check(spark.createDataFrame(rows, "contract_id string, report_date date, current_dpd int, current_pos int"))
    assert forecast_buckets(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_forecast_on_whole_tables(spark, request, folder):
    check(spark.read.parquet(f"{request.getfixturevalue(folder)}/published_reports.parquet"))
