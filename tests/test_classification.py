"""Hand-derived classification cases: projection, resolution and roll."""

from __future__ import annotations

import pytest

from loanroll.operators.delinquency import classify_contracts, worst_dpd_per_contract
from tests.conftest import day, make

# (case, report date, coll_cat, risk_cat, opening, current or None for no PAR row,
#  projected, resolution, roll)
CASES = [
    ("C1", "2024-06-24", "0=CURRENT", "OTHER", 0, None, 7, "RESO", "NORM"),
    ("C2", "2024-06-24", "0=CURRENT", "OTHER", 20, 3, 10, "UNRESO", "FLOW"),
    ("C3", "2024-06-24", "A=1-30", "OTHER", 20, 23, 30, "RESO", "STAB"),
    ("C4", "2024-06-24", "A=1-30", "OTHER", 20, 24, 31, "UNRESO", "FLOW"),
    ("C5", "2024-06-24", "C=61-90", "OTHER", 75, 10, 17, "RESO", "ROLLBACK"),
    ("C6", "2024-06-24", "A=1-30", "A=1-7", 5, 10, 17, "RESO", "STAB"),
    ("C7", "2024-06-24", "B=31-60", "A=1-7", 45, 10, 17, "UNRESO", "FLOW"),
    ("C8", "2024-06-24", None, "A=1-7", 45, 10, 17, "UNRESO", "FLOW"),
    ("C9", "2024-06-24", "G=180+", "OTHER", 200, 82, 89, "RESO", "ROLLBACK"),
    ("C10", "2024-06-24", "G=180+", "OTHER", 200, 83, 90, "UNRESO", "FLOW"),
    ("C11", "2024-06-24", "H=OTR", "OTHER", 100, 100, 107, "RESO", "STAB"),
    ("C12", "2024-06-24", "F=151-180", "OTHER", 180, 173, 180, "RESO", "STAB"),
    ("C13", "2024-06-24", "F=151-180", "OTHER", 180, 174, 181, "UNRESO", "FLOW"),
    ("C14", "2024-06-24", "G=180+", "A=1-7", 200, 10, 17, "RESO", "ROLLBACK"),
    ("C15", "2024-06-24", "B=31-60", "OTHER", 45, -10, -3, "RESO", "ROLLBACK"),
    ("C16", "2024-07-24", "A=1-30", "OTHER", 30, 23, 30, "RESO", "STAB"),
    ("C17", "2024-07-24", "A=1-30", "OTHER", 29, 23, 31, "UNRESO", "FLOW"),
    ("C18", "2024-07-01", "A=1-30", "OTHER", 30, 0, -1, "RESO", "NORM"),
]


@pytest.mark.parametrize("report_date", sorted({c[1] for c in CASES}))
def test_classification_cases(spark, report_date):
    cases = [c for c in CASES if c[1] == report_date]
    prior = make(
        spark,
        "prior_report",
        [
            {"contract_id": c[0], "coll_cat": c[2], "risk_cat": c[3], "opening_dpd": c[4], "colend_ratio": "LK"}
            for c in cases
        ],
    )
    par = make(
        spark,
        "par",
        [{"contract_id": c[0], "late_days": c[5], "ageing_for_par": "PAR"} for c in cases if c[5] is not None],
    )
    got = {
        r["contract_id"]: (r["current_dpd"], r["projected_dpd"], r["cih_reso"], r["reso_rate"])
        for r in classify_contracts(prior, par, [day(report_date)]).collect()
    }
    for case, _, _, _, _, current, projected, reso, roll in cases:
        assert got[case] == (current or 0, projected, reso, roll), case


def test_worst_par_row_ignores_single_space_rows(spark):
    par = make(
        spark,
        "par",
        [
            {"contract_id": "X", "late_days": 40, "ageing_for_par": "PAR"},
            {"contract_id": "X", "late_days": 95, "ageing_for_par": " "},
            {"contract_id": "X", "late_days": 55, "ageing_for_par": None},
            {"contract_id": "Y", "late_days": 300, "ageing_for_par": " "},
            {"contract_id": "Z", "late_days": None, "ageing_for_par": "PAR"},
        ],
    )
    got = {r["contract_id"]: r["late_days"] for r in worst_dpd_per_contract(par).collect()}
    assert got == {"X": 55, "Z": None}


def test_pool_filter_and_repeats(spark):
    prior = make(
        spark,
        "prior_report",
        [
            {"contract_id": "A", "colend_ratio": "LK", "opening_dpd": 0},
            {"contract_id": "A", "colend_ratio": "LK", "opening_dpd": 0},
            {"contract_id": "B", "colend_ratio": "80:20\u00a0", "opening_dpd": 0},
            {"contract_id": "C", "colend_ratio": "80:20", "opening_dpd": 0},
            {"contract_id": "D", "colend_ratio": " LK", "opening_dpd": 0},
            {"contract_id": "E", "colend_ratio": None, "opening_dpd": None},
        ],
    )
    par = make(spark, "par", [])
    ids = sorted(r["contract_id"] for r in classify_contracts(prior, par, [day("2024-06-24")]).collect())
    assert ids == ["A", "A", "B"]


def test_null_opening_dpd_has_no_bucket(spark):
    prior = make(
        spark,
        "prior_report",
        [{"contract_id": "N", "colend_ratio": "LK", "coll_cat": "B=31-60", "opening_dpd": None}],
    )
    par = make(spark, "par", [{"contract_id": "N", "late_days": 10, "ageing_for_par": "PAR"}])
    row = classify_contracts(prior, par, [day("2024-07-24")]).first()
    assert (row["projected_dpd"], row["cih_reso"], row["reso_rate"]) == (18, "RESO", "ROLLBACK")
