"""Reports restated after late corrections equal reports built anew from corrected lists."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from loanroll.operators.late_corrections import LISTS, corrected_list
from loanroll.operators.report import daily_report
from loanroll.plans import daily, queries
from loanroll.schemas import INPUTS
from loanroll.sources.report_store import write_report
from tests.compare import rows_of
from tests.conftest import day, make

DATES = [day(d) for d in ("2024-05-20", "2024-06-24", "2024-06-30", "2024-09-10")]


def _apply_in_turn(rows, corrections, name):
    """The list after one correction at a time."""
    columns = INPUTS[name].fieldNames()
    rows = [r.asDict() for r in rows]
    for c in sorted(corrections, key=lambda c: c["correction_no"]):
        if c["list_name"] != name:
            continue
        if c["action"] == "add":
            new = {**c.asDict(), LISTS[name]: c["correction_date"]}
            rows.append({k: new.get(k) for k in columns})
        elif c["action"] == "withdraw":
            key = (c["contract_id"], c["correction_date"])
            rows = [r for r in rows if (r["contract_id"], r[LISTS[name]]) != key]
    return rows


def _files(folder):
    return {
        os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
        for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restated_reports_equal_reports_of_the_corrected_lists(spark, tmp_path, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    if not os.path.exists(f"{tables}/late_corrections.parquet"):
        pytest.skip("no late corrections here")
    inputs = queries.load_inputs(spark, tables)
    late = spark.read.parquet(f"{tables}/late_corrections.parquet")
    corrections = late.collect()
    corrected = replace(
        inputs, **{n: make(spark, n, _apply_in_turn(getattr(inputs, n).collect(), corrections, n)) for n in LISTS}
    )
    before = rows_of(tuple(r) for r in daily_report(inputs, DATES).collect())
    after = rows_of(tuple(r) for r in daily_report(corrected, DATES).collect())

    out = str(tmp_path / "reports")
    write_report(daily_report(inputs, DATES), out, DATES)
    untouched = _files(out)
    for _ in range(2):  # a rerun ends in the same reports and changes
        changes = daily.restate_reports(spark, inputs, late, out, str(tmp_path / "changes")).collect()
        assert rows_of(tuple(r)[1:] for r in changes if r["change"] == "removed") == before - after
        assert rows_of(tuple(r)[1:] for r in changes if r["change"] == "added") == after - before
        assert rows_of(tuple(r) for r in spark.read.parquet(out).collect()) == after
    changed = {f"report_date={r['report_date']}" for r in changes}
    assert changed and len(changed) < len(DATES)
    now = _files(out)
    for path, written in untouched.items():
        kept = os.path.basename(os.path.dirname(path)) not in changed
        assert (now.get(path) == written) == kept


def test_withdrawals_remove_only_rows_that_came_before(spark):
    rows = [{"contract_id": c, "override_date": d} for c, d in (("K1", "1/6/2024"), ("K1", None), (None, "1/6/2024"), ("K2", "1/6/2024"))]
    steps = [
        ("withdraw", "K1", "1/6/2024"), ("add", "K1", "1/6/2024"), ("add", "K3", "2/6/2024"), ("withdraw", "K3", "2/6/2024"),
        ("withdraw", "K1", None), ("withdraw", None, "1/6/2024"), ("withdraw", "K2", "01/6/2024"), ("change", "K2", "1/6/2024"),
    ]
    late = spark.createDataFrame(
        [(i, "manual_reso", *s, None, None) for i, s in enumerate(steps)],
        "correction_no long, list_name string, action string, contract_id string, correction_date string, cih_flag string, cih_amount string",
    )
    left = corrected_list(make(spark, "manual_reso", rows), late, "manual_reso").collect()
    assert sorted((r["contract_id"], r["override_date"]) for r in left) == [("K1", "1/6/2024"), ("K2", "1/6/2024")]
    assert corrected_list(make(spark, "manual_reso", rows), late.limit(0), "manual_reso").count() == 4


def test_nothing_in_reach_changes_nothing(spark, tmp_path, tables):
    inputs = queries.load_inputs(spark, tables)
    late = spark.read.parquet(f"{tables}/late_corrections.parquet").limit(0)
    out = str(tmp_path / "reports")
    write_report(daily_report(inputs, DATES[:1]), out, DATES[:1])
    files = _files(out)
    assert daily.restate_reports(spark, inputs, late, out, str(tmp_path / "changes")).count() == 0
    assert _files(out) == files
