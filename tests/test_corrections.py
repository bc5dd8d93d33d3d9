"""Hand-derived correction cases on 2024-06-24, through the whole report."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from loanroll.operators.report import LoanInputs, daily_report
from loanroll.plans import queries
from tests.conftest import day, make

D = day("2024-06-24")

# Contract shapes: an unresolved one (current bucket but late) and a resolved one (not late).
UNRESO = {"coll_cat": "0=CURRENT", "risk_cat": "OTHER", "opening_dpd": 20, "colend_ratio": "LK"}
RESO = {"coll_cat": "0=CURRENT", "risk_cat": "OTHER", "opening_dpd": 0, "colend_ratio": "LK"}


def _inputs(spark, prior, par, cih=(), removal=(), reso=(), unreso=(), bounces=()):
    return LoanInputs(
        prior_report=make(spark, "prior_report", prior),
        par=make(spark, "par", par),
        payments_normal=make(spark, "payments_normal", []),
        payments_hybrid=make(spark, "payments_hybrid", []),
        old_payments_normal=make(spark, "old_payments_normal", []),
        old_payments_hybrid=make(spark, "old_payments_hybrid", []),
        cih=make(spark, "cih", list(cih)),
        cih_removal=make(spark, "cih_removal", list(removal)),
        manual_reso=make(spark, "manual_reso", list(reso)),
        manual_unreso=make(spark, "manual_unreso", list(unreso)),
        bounces=make(spark, "bounces", list(bounces)),
    )


def test_correction_cases(spark):
    late = ["V1", "V3", "V4", "V5", "V6", "V7", "V9A", "V9B"]
    on_time = ["V2", "V8", "V12"]
    prior = [{"contract_id": c, **UNRESO} for c in late] + [{"contract_id": c, **RESO} for c in on_time]
    prior[late.index("V3")].update(cih_flag="YES", cih_date="45460", cih_amount=Decimal("12.00"))
    prior[late.index("V4")].update(cih_flag="Yes")
    par = [{"contract_id": c, "late_days": 3, "ageing_for_par": "PAR"} for c in late]
    cih = [
        {"contract_id": "v1", "cih_flag": "Yes", "cih_amount": "1,500"},
        {"contract_id": "V2", "cih_flag": "Yes", "cih_amount": "10"},
        {"contract_id": "V4", "cih_flag": None, "cih_amount": "20"},
        {"contract_id": "V5", "cih_flag": "Y", "cih_amount": "30"},
        {"contract_id": "V6", "cih_flag": "Yes", "cih_amount": "40"},
    ]
    removal = [{"contract_id": "V6", "cih_flag": "No", "cih_amount": "0", "cih_date": "6/20/2024"}]
    reso = [
        {"contract_id": "V7", "override_date": "2024-06-30"},
        {"contract_id": "V8", "override_date": "6/2/2024"},
        {"contract_id": "V9A", "override_date": "2024-05-31"},
        {"contract_id": "V9B ", "override_date": "2024-06-10"},
    ]
    unreso = [{"contract_id": "V8", "override_date": "2024-06-15"}]
    bounces = [
        {"contract_id": "V10", "status": "Add in DRR"},
        {"contract_id": "V11", "status": "add in drr"},
        {"contract_id": "V11", "status": "ADD IN DRR"},
        {"contract_id": "V12", "status": "Add in DRR"},
        {"contract_id": "V13", "status": "Add in DRR "},
    ]
    rows = daily_report(_inputs(spark, prior, par, cih, removal, reso, unreso, bounces), [D]).collect()
    by_id: dict[str, list] = {}
    for r in rows:
        by_id.setdefault(r["contract_id"], []).append(r)

    (v1,) = by_id["V1"]
    assert (v1["cih_reso"], v1["reso_status"], v1["cih_date"], v1["cih_amount"]) == ("CIH", "UNRESO", D, Decimal("1500.00"))
    (v2,) = by_id["V2"]
    assert (v2["cih_reso"], v2["reso_status"], v2["cih_flag"], v2["cih_date"]) == ("RESO", "RESO", "Yes", D)
    (v3,) = by_id["V3"]
    assert (v3["cih_reso"], v3["cih_flag"], v3["cih_date"], v3["cih_amount"]) == ("CIH", "YES", day("2024-06-17"), Decimal("12.00"))
    (v4,) = by_id["V4"]
    assert (v4["cih_reso"], v4["cih_flag"]) == ("UNRESO", None)
    (v5,) = by_id["V5"]
    assert (v5["cih_reso"], v5["cih_flag"]) == ("UNRESO", "Y")
    (v6,) = by_id["V6"]
    assert (v6["cih_reso"], v6["reso_status"], v6["cih_flag"], v6["cih_date"]) == ("CIH", "UNRESO", "No", day("2024-06-20"))
    (v7,) = by_id["V7"]
    assert (v7["cih_reso"], v7["reso_status"], v7["reso_rate"]) == ("reso", "reso", "FLOW")
    (v8,) = by_id["V8"]
    assert (v8["cih_reso"], v8["reso_status"]) == ("unreso", "unreso")
    assert [r["cih_reso"] for r in by_id["V9A"] + by_id["V9B"]] == ["UNRESO", "UNRESO"]
    (v10,) = by_id["V10"]
    assert v10["cih_reso"] is None and v10["coll_cat"] is None and v10["emi_collected"] == Decimal("0.00")
    assert len(by_id["V11"]) == 2
    assert len(by_id["V12"]) == 1 and by_id["V12"][0]["cih_reso"] == "RESO"
    assert "V13" not in by_id


def test_manual_reason_column_and_window_end(spark):
    from loanroll.operators.corrections import apply_manual_overrides, flag_manual_ids, manual_flags
    from loanroll.operators.dating import stamp

    prior = make(spark, "prior_report", [{"contract_id": c, **UNRESO} for c in ("A", "B", "C")])
    d = day("2024-06-30")
    contracts = stamp(prior.withColumn("cih_reso", prior.coll_cat), [d])
    reso = make(spark, "manual_reso", [{"contract_id": "A", "override_date": "7/31/2024"},
                                       {"contract_id": "A", "override_date": "7/31/2024"},
                                       {"contract_id": "B", "override_date": "8/1/2024"}])
    unreso = make(spark, "manual_unreso", [{"contract_id": None, "override_date": "7/1/2024"}])
    out = apply_manual_overrides(flag_manual_ids(contracts, manual_flags(reso, unreso, [d])))
    got = sorted((r["contract_id"], r["cih_reso"], r["cih_reso_reason"]) for r in out.collect())
    assert got == [("A", "reso", "manual reso"), ("B", "0=CURRENT", None), ("C", "0=CURRENT", None)]


def test_listed_contracts_get_their_label_and_the_unresolved_list_wins(spark, odd_tables):
    """Labels of whole tables, from the lists as the audit of corrections reads them."""
    listed = {"manual_reso": set(), "manual_unreso": set()}
    for r in queries.audit_corrections(spark, odd_tables).collect():
        if r.source in listed and r.outcome in ("applied", "overruled"):
            listed[r.source].add(r.contract_id)
    assert all(listed.values())
    label = lambda c, old: "unreso" if c in listed["manual_unreso"] else "reso" if c in listed["manual_reso"] else old
    pooled = queries.filter_pool(spark, odd_tables).select("contract_id", "cih_reso").collect()
    found = queries.conditional_update(spark, odd_tables).collect()
    assert Counter(map(tuple, found)) == Counter((c, label(c, old)) for c, old in pooled)
