"""Changes published while files land equal totals computed anew after every landing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loanroll.operators.payments import collections_by_month
from loanroll.operators.receipts import newest_landings
from loanroll.plans.queries import combine_collections, load_inputs
from loanroll.sources.tables import conform
from loanroll.streaming import landings
from tests.compare import rows_of
from tests.conftest import day

D = day("2024-06-24")
FEEDS = ("normal", "hybrid")


def _expected(spark, tables):
    """Totals over the whole feeds after each landing, compared with those before it."""
    inputs = load_inputs(spark, tables)
    landed = {f: spark.read.parquet(f"{tables}/landed_{f}.parquet").persist() for f in FEEDS}
    numbers = sorted({r[0] for f in FEEDS for r in landed[f].select("landing_no").distinct().collect()})
    before, changes = {}, []
    for number in [0, *numbers]:
        feeds = [
            getattr(inputs, f"payments_{f}").unionByName(
                conform(newest_landings(landed[f].where(F.col("landing_no") <= number)), f"payments_{f}")
            )
            for f in FEEDS
        ]
        totals = collections_by_month(
            inputs.prior_report, *feeds, inputs.old_payments_normal, inputs.old_payments_hybrid, [D.replace(day=1)]
        )
        now = {r["contract_id"]: (r["emi_collected"], r["lpp_collected"]) for r in totals.collect()}
        if number:
            for c in before.keys() | now.keys():
                new = now.get(c, (0, 0))
                if new != before.get(c, (0, 0)):
                    changes.append((c, number, *(f"{v:.2f}" for v in new)))
        before = now
    return rows_of(changes)


def _run(spark, folder, tables, out, checkpoint):
    inputs = load_inputs(spark, tables)
    streams = [landings.read_landings(spark, f"{folder}/{f}", f"payments_{f}", max_files_per_trigger=2) for f in FEEDS]
    rows = landings.landed_payments(*streams, inputs.old_payments_normal, inputs.old_payments_hybrid, D)
    query = landings.start_intraday_changes(rows, inputs.prior_report, out, checkpoint, available_now=True)
    query.awaitTermination()
    return landings.read_intraday_changes(spark, out, combine_collections(spark, tables))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_equal_totals_computed_anew(spark, tmp_path, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    if not os.path.exists(f"{tables}/landed_normal.parquet"):
        pytest.skip("no landed files here")
    folder, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    # Rows of one landing are spread over several files and arrive in any order.
    for part in (1, 0):
        for f in FEEDS:
            landed = spark.read.parquet(f"{tables}/landed_{f}.parquet")
            half = landed.where(F.pmod(F.xxhash64(*landed.columns), F.lit(2)) == part)
            half.repartition(3).write.mode("append").parquet(f"{folder}/{f}")
        changes = _run(spark, folder, tables, out, checkpoint)
    expected = _expected(spark, tables)
    assert expected
    assert rows_of(tuple(r) for r in changes.collect()) == expected
    # Nothing new has landed, so a restart publishes nothing.
    again = _run(spark, folder, tables, out, checkpoint)
    assert rows_of(tuple(r) for r in again.collect()) == expected
