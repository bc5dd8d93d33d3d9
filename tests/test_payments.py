"""Hand-derived payment cases on 2024-06-24."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from loanroll.operators.payments import collections_by_month
from tests.conftest import day, make

D = day("2024-06-24")
BASE = {
    "payment_mode": "UPI",
    "payment_date": day("2024-06-10"),
    "received_date": day("2024-06-10"),
    "principal": Decimal("80"),
    "interest": Decimal("15"),
    "excess": Decimal("5"),
    "charges": Decimal("3"),
}

NORMAL = {
    "M1": {},
    "M2": {"payment_date": day("2024-05-31"), "tag": True},
    "M3": {"payment_date": day("2024-08-01")},
    "M4": {"payment_mode": "BT TRANSFER CASE", "tag": True},
    "M5": {"payment_mode": "bt transfer case"},
    "M6": {"narration": "credit EX-GRATIA INTEREST RELIEF FUND june"},
    "M7": {"payment_mode": None, "narration": None},
    "M8": {"payment_mode": "E-NACH"},
    "M9": {"payment_mode": "E-NACH"},
    "M10": {"payment_mode": "E-NACH", "tag": True},
    "M11": {},
    "M12": {},
    "M13": {"excess": None},
    "M16": {},
}
CONTRACTS = {
    "M7": {"coll_cat": "G=180+"},
    "M8": {"coll_cat": "G=180+"},
    "M9": {"coll_cat": "G=180+", "cih_date": "2024-06-01"},
    "M10": {"coll_cat": "G=180+"},
    "M11": {"coll_cat": "0=CURRENT", "bounced_date": "2024-06-11"},
    "M12": {"coll_cat": "0=CURRENT", "bounced_date": "45453"},
}
EXPECTED = {
    "M1": ("100.00", "3.00"), "M2": None, "M3": ("100.00", "3.00"), "M4": None,
    "M5": ("100.00", "3.00"), "M6": None, "M7": ("100.00", "3.00"), "M8": None,
    "M9": ("100.00", "3.00"), "M10": ("100.00", "3.00"), "M11": None, "M12": ("100.00", "3.00"),
    "M13": ("0.00", "3.00"), "M14": ("50.00", "0.00"), "M15": None, "M16": ("150.00", "3.00"),
}


def _totals(spark, prior_rows, normal_rows, hybrid_rows, old_n, old_h, months):
    out = collections_by_month(
        make(spark, "prior_report", prior_rows),
        make(spark, "payments_normal", normal_rows),
        make(spark, "payments_hybrid", hybrid_rows),
        make(spark, "old_payments_normal", old_n),
        make(spark, "old_payments_hybrid", old_h),
        months,
    )
    return out


def test_payment_cases(spark):
    normal, old_n = [], []
    for i, (case, change) in enumerate(NORMAL.items()):
        row = {**BASE, **change, "contract_id": case, "transaction_id": f"T{i}"}
        if row.pop("tag", False):
            old_n.append({"transaction_id": f"T{i}"})
        normal.append(row)
    prior = [{"contract_id": c, "coll_cat": "A=1-30", **CONTRACTS.get(c, {})} for c in EXPECTED]
    hybrid = [
        {"event_id": 1, "contract_id": "M14", "event_type": "Transaction", "event_date": "2024-01-05",
         "payment_mode": "UPI", "narration": "HYB1", "amount": Decimal("50")},
        {"event_id": 2, "contract_id": "M15", "event_type": "Fee", "event_date": "2024-06-05",
         "payment_mode": "UPI", "narration": "HYB2", "amount": Decimal("50")},
        {"event_id": 3, "contract_id": "M16", "event_type": "Transaction", "event_date": "45292",
         "payment_mode": "UPI", "narration": "HYB3", "amount": Decimal("50")},
    ]
    old_h = [{"narration": "HYB2"}, {"narration": ""}, {"narration": None}]
    got = {
        r["contract_id"]: (f"{r['emi_collected']:.2f}", f"{r['lpp_collected']:.2f}")
        for r in _totals(spark, prior, normal, hybrid, old_n, old_h, [D.replace(day=1)]).collect()
    }
    for case, expected in EXPECTED.items():
        assert got.get(case) == expected, case


def test_repeated_prior_rows_multiply_and_absent_contracts_count(spark):
    prior = [{"contract_id": "K", "coll_cat": "A=1-30"}, {"contract_id": "K", "coll_cat": "A=1-30"}]
    normal = [
        {**BASE, "contract_id": "K", "transaction_id": "T1"},
        {**BASE, "contract_id": "K", "transaction_id": "T1"},
        {**BASE, "contract_id": "OUT", "transaction_id": "T2"},
        {**BASE, "contract_id": None, "transaction_id": "T3"},
    ]
    got = {
        r["contract_id"]: r["emi_collected"]
        for r in _totals(spark, prior, normal, [], [], [], [D.replace(day=1)]).collect()
    }
    assert got == {"K": Decimal("400.00"), "OUT": Decimal("100.00")}


def test_month_filter_per_report_month(spark):
    normal = [
        {**BASE, "contract_id": "K", "transaction_id": "T1", "payment_date": day("2024-06-10")},
        {**BASE, "contract_id": "K", "transaction_id": "T2", "payment_date": day("2024-07-02")},
    ]
    months = [day("2024-06-01"), day("2024-07-01")]
    got = {
        r["month_start"]: r["emi_collected"]
        for r in _totals(spark, [], normal, [], [], [], months).where(F.col("contract_id") == "K").collect()
    }
    assert got == {day("2024-06-01"): Decimal("200.00"), day("2024-07-01"): Decimal("100.00")}


def test_repeated_prior_rows_with_different_profiles_count_per_row(spark):
    # Three prior rows of one contract: two current rows bounced after the
    # payments (excluded) and one row in A=1-30 (counted), so each payment
    # counts once, for the one row that admits it.
    prior = [
        {"contract_id": "K", "coll_cat": "0=CURRENT", "bounced_date": "2024-06-20"},
        {"contract_id": "K", "coll_cat": "0=CURRENT", "bounced_date": "2024-06-20"},
        {"contract_id": "K", "coll_cat": "A=1-30"},
        {"contract_id": "K", "coll_cat": "A=1-30"},
    ]
    normal = [
        {**BASE, "contract_id": "K", "transaction_id": "T1"},
        {**BASE, "contract_id": "K", "transaction_id": "T2", "received_date": day("2024-06-22")},
    ]
    got = {
        r["contract_id"]: (r["emi_collected"], r["lpp_collected"])
        for r in _totals(spark, prior, normal, [], [], [], [D.replace(day=1)]).collect()
    }
    # T1 (before the bounce) counts for the two A rows only: 2 x 100.
    # T2 (after the bounce) counts for all four rows: 4 x 100.
    assert got == {"K": (Decimal("600.00"), Decimal("18.00"))}
