"""Desk summaries against brute-force totals over a small built report."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql.types import DateType, StructField, StructType

from loanroll.operators.summaries import collections_by_bucket, roll_matrix
from loanroll.schemas import REPORT
from tests.conftest import day

D1, D2 = day("2024-06-24"), day("2024-06-25")


def _row(cid, cat, status, rate, opening, projected, pos, due, emi, lpp):
    values = {name: None for name in REPORT.fieldNames()}
    values.update(
        contract_id=cid, coll_cat=cat, reso_status=status, reso_rate=rate, opening_dpd=opening,
        projected_dpd=projected, current_pos=pos, opening_pos=pos, emi_due=due,
        emi_collected=emi, lpp_collected=lpp,
    )
    return values


ROWS = [
    (D1, _row("C1", "A=1-30", "RESO", "STAB", 10, 20, Decimal("100.50"), Decimal("10"), Decimal("10"), Decimal("1"))),
    # A repeated row counts twice.
    (D1, _row("C1", "A=1-30", "RESO", "STAB", 10, 20, Decimal("100.50"), Decimal("10"), Decimal("10"), Decimal("1"))),
    (D1, _row("C2", "A=1-30", "UNRESO", "FLOW", 25, 45, None, Decimal("7"), Decimal("0"), Decimal("0"))),
    (D1, _row("C3", "0=CURRENT", "RESO", "NORM", 0, 0, Decimal("50"), None, Decimal("5"), Decimal("0"))),
    # An id-only row of a newly bounced contract.
    (D1, _row("C4", None, None, None, None, None, None, None, Decimal("0"), Decimal("0"))),
    (D2, _row("C1", "A=1-30", "RESO", "STAB", 10, 35, Decimal("100.50"), Decimal("10"), Decimal("3"), Decimal("0"))),
]


def _report(spark):
    fields = REPORT.fieldNames()
    schema = StructType([*REPORT.fields, StructField("report_date", DateType())])
    return spark.createDataFrame([tuple(r[f] for f in fields) + (d,) for d, r in ROWS], schema)


def _bucket(days):
    if days is None or days < 0:
        return None
    labels = ["0=CURRENT", "A=1-30", "B=31-60", "C=61-90", "D=91-120", "E=121-150", "F=151-180", "G=180+"]
    return labels[min(7, (days + 29) // 30)]


def _brute(key, columns):
    out = defaultdict(lambda: [0] + [Decimal(0)] * len(columns))
    for d, r in ROWS:
        acc = out[key(d, r)]
        acc[0] += 1
        for i, c in enumerate(columns, start=1):
            acc[i] += r[c] or Decimal(0)
    return {k: tuple(v) for k, v in out.items()}


def test_collections_by_bucket(spark):
    cols = ["current_pos", "emi_due", "emi_collected", "lpp_collected"]
    got = {
        (r["report_date"], r["coll_cat"], r["reso_status"]): tuple(r[c] for c in ["contracts", *cols])
        for r in collections_by_bucket(_report(spark)).collect()
    }
    assert got == _brute(lambda d, r: (d, r["coll_cat"], r["reso_status"]), cols)


def test_roll_matrix(spark):
    cols = ["opening_pos", "current_pos"]
    got = {
        (r["report_date"], r["opening_bucket"], r["projected_bucket"], r["reso_rate"]): tuple(
            r[c] for c in ["contracts", *cols]
        )
        for r in roll_matrix(_report(spark)).collect()
    }
    expected = _brute(
        lambda d, r: (d, _bucket(r["opening_dpd"]), _bucket(r["projected_dpd"]), r["reso_rate"]), cols
    )
    assert got == expected
    assert got[(D2, "A=1-30", "B=31-60", "STAB")][0] == 1
