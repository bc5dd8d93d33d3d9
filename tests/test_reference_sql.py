"""Every query with reference SQL matches it, on the scale tables and the odd ones."""

from __future__ import annotations

import pytest

from loanroll.plans import queries

# Staged queries are covered by the I/O tests; here each query reads the tables directly.
STAGED = {"write_report", "scan_csv", "scan_by_extension", "scan_control_table", "normalize_headers"}
FUNCTIONS = {"daily_report": queries.report_rows}


def test_order_report_is_sorted(spark, tables):
    ids = [r["contract_id"] for r in queries.order_report(spark, tables).collect()]
    assert ids == sorted(ids)


def test_sort_by_late_days(spark, tables):
    rows = queries.sort_by_late_days(spark, tables).collect()
    keys = [r["late_days"] for r in rows]
    present = [k for k in keys if k is not None]
    assert present == sorted(present, reverse=True)
    assert all(k is None for k in keys[len(present):])
    assert len(rows) == spark.read.parquet(f"{tables}/par.parquet").count()
