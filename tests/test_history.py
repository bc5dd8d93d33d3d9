"""Comparisons of published reports, on rows made for the tests and against a count by hand."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import duckdb
import pytest

from loanroll.operators.history import UnpublishedDateError, report_diff, status_history
from loanroll.plans import queries

SCHEMA = (
    "contract_id string, report_date date, reso_status string, reso_rate string, current_dpd int, "
    "emi_collected decimal(18,2), lpp_collected decimal(18,2)"
)
D1, D2, D4 = (_dt.date(2024, 6, d) for d in (1, 2, 4))


def row(contract, date, status="RESO", rate="NORM", dpd=0, emi="1.00", lpp=None):
    return contract, date, status, rate, dpd, emi and Decimal(emi), lpp and Decimal(lpp)


def test_diff_sees_changes_but_no_repeats(spark):
    rows = [
        row("same", D1), row("same", D1), row("same", D2), row("label", D1), row("label", D2, "reso"),
        row("two", D1), row("two", D2), row("two", D2, "UNRESO"), row("new", D2, None), row("gone", D1),
        row("paid", D1), row("paid", D2, emi="2.00"), row("empty", D1, ""), row("empty", D2, None), row("null", D1, None, None, emi=None), row("null", D2, None, None, emi=None),
    ]
    published = spark.createDataFrame(rows, SCHEMA)
    found = {r.contract_id: r for r in report_diff(published, D1, D2).collect()}
    assert {c: r.change for c, r in found.items()} == {
        "label": "changed", "two": "changed", "new": "appeared", "gone": "disappeared", "paid": "changed", "empty": "changed"
    }
    assert found["two"].reso_status_after == "RESO|UNRESO"
    assert found["new"].reso_status_after is None and found["gone"].emi_collected_after is None
    back = {r.contract_id: r.change for r in report_diff(published, D2, D1).collect()}
    assert back["new"] == "disappeared" and back["gone"] == "appeared"
    with pytest.raises(UnpublishedDateError):
        report_diff(published, D1, _dt.date(2024, 6, 3))


def test_history_of_spells(spark):
    rows = [
        row("a", D1), row("a", D2, "reso", dpd=9), row("a", D4, "UNRESO"), row("a", D4),
        row("b", D1, None, dpd=None), row("b", D4, None, dpd=None),
    ]
    found = status_history(spark.createDataFrame(rows, SCHEMA)).orderBy("contract_id", "first_date").collect()
    assert [tuple(r) for r in found] == [
        ("a", "RESO", D1, D2, 2, 9, False), ("a", "UNRESO", D4, D4, 1, 0, True),
        ("b", None, D1, D1, 1, None, False), ("b", None, D4, D4, 1, None, True),
    ]


def test_history_covers_every_contract_and_date_once(spark, tables):
    reports = queries.status_history(spark, tables).agg({"reports": "sum"}).first()[0]
    sql = f"select count(distinct (contract_id, report_date)) from '{tables}/published_reports.parquet'"
    assert reports == duckdb.sql(sql).limit(1).fetchall()[0][0]
