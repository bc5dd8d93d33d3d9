"""Open bounces against a day-by-day loop, and the audits of payments and corrections, case by case and on whole tables."""

from __future__ import annotations

import datetime as _dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanroll.operators.audits import audit_corrections, reconcile_collections
from loanroll.operators.recovery import bounce_recovery
from loanroll.operators.report import LoanInputs
from loanroll.plans import queries
from tests.conftest import day, make

POOL = "LK"


def open_amounts_by_hand(bounces, receipts):
    """Bounces and receipts are (contract, day, amount)."""
    out = {}
    for contract in {c for c, d, _ in bounces if c is not None and d is not None}:
        own = [(d, max(a or 0, 0)) for c, d, a in bounces if c == contract and d is not None]
        first = min(d for d, _ in own)
        paid = [(d, a or 0) for c, d, a in receipts if c == contract and d is not None and d >= first]
        left, bounced, since = Decimal(0), Decimal(0), None
        for today in sorted({d for d, _ in own + paid}):
            new = sum(a for d, a in own if d == today)
            bounced += new
            left = min(bounced, max(Decimal(0), left + new - sum(a for d, a in paid if d == today)))
            since = (since or today) if left > 0 else None
        out[contract] = (bounced, left, since)
    return out


def found_amounts(df):
    return {r.contract_id: (r.bounced_amount, r.open_amount, r.open_since) for r in df.collect()}


def test_open_amount_is_held_between_its_bounds(spark):
    moves = {
        "paid": [("b", 1, 100), ("r", 2, 100)],
        "part": [("b", 1, 100), ("r", 3, 40)],
        "early": [("r", 1, 500), ("b", 2, 100)],
        "over": [("b", 1, 100), ("r", 2, 900), ("b", 3, 50)],
        "reversed": [("b", 1, 100), ("r", 2, 100), ("r", 5, -30)],
        "reversed more": [("b", 1, 100), ("r", 5, -900)],
        "same day": [("b", 1, 100), ("r", 1, 100)],
        "null and negative": [("b", 1, None), ("b", 1, -5), ("b", 4, 7), ("r", 4, None)],
    }
    date = lambda d: _dt.date(2024, 6, d)
    rows = lambda kind: [(c, date(d), a and Decimal(a)) for c, m in moves.items() for k, d, a in m if k == kind]
    bounces = make(spark, "bounces", [dict(contract_id=c, bounce_date=d, bounce_amount=a) for c, d, a in rows("b")] + [dict(contract_id="undated")])
    normal = make(spark, "payments_normal", [dict(transaction_id="t", contract_id=c, received_date=d, principal=a, interest=Decimal(0), excess=Decimal(0)) for c, d, a in rows("r")])
    found = found_amounts(bounce_recovery(bounces, normal, make(spark, "payments_hybrid", [])))
    assert found == open_amounts_by_hand(rows("b"), rows("r"))
    assert found["reversed"] == (100, 30, date(5)) and found["over"] == (150, 50, date(3)) and found["early"][1] == 100


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_open_amounts_of_whole_tables_equal_a_loop(spark, folder, request):
    tables = request.getfixturevalue(folder)
    bounces = [tuple(r) for r in queries._t(spark, tables, "bounces").select("contract_id", "bounce_date", "bounce_amount").collect()]
    normal = queries.filter_relief_narration(spark, tables).where("payment_mode is distinct from 'BT TRANSFER CASE'")
    hybrid = queries.filter_transaction_events(spark, tables)
    dates = {r.raw: r.parsed for r in queries.convert_to_date(spark, tables).collect()}
    receipts = [(r.contract_id, r.received_date, None if None in (r.principal, r.interest, r.excess) else r.principal + r.interest + r.excess) for r in normal.collect()]
    receipts += [(r.contract_id, dates.get(r.event_date), r.amount) for r in hybrid.collect()]
    own = {c for c, _, _ in bounces}
    expected = open_amounts_by_hand(bounces, [r for r in receipts if r[0] in own])
    assert found_amounts(queries.bounce_recovery(spark, tables)) == expected and expected


def inputs_of(spark, **rows):
    return LoanInputs(**{n: make(spark, n, rows.get(n, [])) for n in LoanInputs.__dataclass_fields__})


def test_every_outcome_of_a_payment(spark):
    one = Decimal(1)

    def paid(ref, contract, date="2024-06-10", received="2024-06-10", mode="UPI", **more):
        return dict(transaction_id=ref, contract_id=contract, payment_date=date and day(date), received_date=day(received), payment_mode=mode, principal=one, interest=one, excess=one, charges=one) | more

    prior = [
        dict(contract_id="in", colend_ratio=POOL), dict(contract_id="in", colend_ratio=POOL),
        dict(contract_id="out", colend_ratio="BC"), dict(contract_id="current", coll_cat="0=CURRENT", bounced_date="2024-06-20", colend_ratio=POOL),
        dict(contract_id="deep", coll_cat="G=180+", cih_date="0", colend_ratio=POOL),
        dict(contract_id="mixed", coll_cat="0=CURRENT", bounced_date="2024-06-20", colend_ratio=POOL), dict(contract_id="mixed", colend_ratio=POOL),
    ]
    found = reconcile_collections(
        inputs_of(
            spark, prior_report=prior,
            payments_normal=[
                paid("1", "in", "2024-05-31"), paid("2", "in", None), paid("3", "in", mode="BT TRANSFER CASE"),
                paid("4", "in", narration="EX-GRATIA interest relief fund"), paid("5", None), paid("6", "current"), paid("7", "deep", mode="E-NACH"),
                paid("8", "nowhere"), paid("9", "in"), paid("10", "mixed"), paid("11", "current"), paid("12", "bounced", interest=None), paid("13", "out"),
            ],
            payments_hybrid=[dict(event_id=1, contract_id="in", event_type="Fee", amount=one), dict(event_id=2, contract_id="in", event_type="TRANSACTION", amount=None)],
            old_payments_normal=[dict(transaction_id="11")],
            bounces=[dict(contract_id="bounced", status="Add in DRR")],
        ),
        F.lit(day("2024-06-24")),
    )
    assert {(r.feed, r.outcome): (r.payments, int(r.received), int(r.counted)) for r in found.collect()} == {
        ("normal", "outside month"): (2, 8, 0), ("normal", "balance transfer"): (1, 4, 0), ("normal", "relief fund"): (1, 4, 0),
        ("normal", "no contract"): (1, 4, 0), ("normal", "before bounce"): (1, 4, 0), ("normal", "auto debit"): (1, 4, 0),
        ("normal", "not in report"): (2, 8, 8),
        # Two prior rows count a payment twice; one of the mixed contract's lets it through; a tag does too.
        ("normal", "reported"): (4, 15, 8 + 4 + 4 + 1),
        ("hybrid", "not a transaction"): (1, 1, 0), ("hybrid", "reported"): (1, 0, 0),
    }


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_reconciled_money_adds_up(spark, folder, request):
    tables = request.getfixturevalue(folder)
    found = queries.reconcile_collections(spark, tables).toPandas()
    normal, hybrid = (queries._t(spark, tables, n) for n in ("payments_normal", "payments_hybrid"))
    assert found.payments.sum() == normal.count() + hybrid.count()
    parts = [normal.agg(F.sum(c)).first()[0] for c in ("principal", "interest", "excess", "charges")]
    assert found.received.sum() == sum(parts) + hybrid.agg(F.sum("amount")).first()[0]
    totals = queries.combine_collections(spark, tables)
    assert found.counted.sum() == totals.agg(F.sum(F.col("emi_collected") + F.col("lpp_collected"))).first()[0]


def test_every_fate_of_a_correction(spark):
    pool = ["LN1", "LN2", "LN3 ", "\u00a0LN3", "ln4"]
    june, may = "2024-06-03", "2024-05-03"
    found = audit_corrections(
        inputs_of(
            spark, prior_report=[dict(contract_id=c, colend_ratio=POOL) for c in pool] + [dict(contract_id="LN9", colend_ratio="BC")],
            cih=[dict(contract_id=c) for c in ("ln1", "LN2", " LN1", "LN9", "\u00a0 ", "ln4")],
            cih_removal=[dict(contract_id="LN2", cih_date=june), dict(contract_id="LN1", cih_date=may), dict(contract_id=None, cih_date=june)],
            manual_reso=[dict(contract_id="LN1", override_date=june), dict(contract_id="LN2", override_date="45446"), dict(contract_id="LN3", override_date=june), dict(contract_id="LN1", override_date="soon")],
            manual_unreso=[dict(contract_id="LN1", override_date=june), dict(contract_id="LN2", override_date=may), dict(contract_id="LN1", override_date=june)],
        ),
        F.lit(day("2024-06-24")),
    )
    assert Counter(tuple(r) for r in found.collect()) == Counter(
        [
            ("cih", "ln1", "applied", None), ("cih", "LN2", "overruled", None), ("cih", " LN1", "misspelt", "LN1"),
            ("cih", "LN9", "not in report", None), ("cih", "\u00a0 ", "no id", None), ("cih", "ln4", "misspelt", "ln4"),
            ("cih_removal", "LN2", "applied", None), ("cih_removal", "LN1", "outside window", None), ("cih_removal", None, "no id", None),
            ("manual_reso", "LN1", "overruled", None), ("manual_reso", "LN2", "applied", None), ("manual_reso", "LN3", "misspelt", "LN3 "),
            ("manual_reso", "LN1", "unreadable date", None), ("manual_unreso", "LN1", "applied", None),
            ("manual_unreso", "LN2", "outside window", None), ("manual_unreso", "LN1", "applied", None),
        ]
    )


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_all_corrections_are_explained(spark, folder, request):
    """Applied manual lists are those that the corrected contracts show."""
    tables = request.getfixturevalue(folder)
    found = defaultdict(list)
    for r in queries.audit_corrections(spark, tables).collect():
        found[r.source, r.outcome].append(r.contract_id)
    names = ("cih", "cih_removal", "manual_reso", "manual_unreso")
    for name in names:
        assert sum(len(v) for (s, _), v in found.items() if s == name) == queries._t(spark, tables, name).count()
    corrected = queries.correct_contracts(spark, tables)
    for name, reason in (("manual_reso", "manual reso"), ("manual_unreso", "manual unreso")):
        shown = corrected.where(F.col("cih_reso_reason") == reason).select("contract_id").distinct()
        assert {r[0] for r in shown.collect()} == set(found[name, "applied"])
