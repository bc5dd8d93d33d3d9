"""The prior report that a day hands on to the next: row by row, over three days, and on whole tables."""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanroll.operators.delinquency import filter_pool
from loanroll.operators.report import LoanInputs, next_prior_report
from loanroll.plans import daily, queries
from loanroll.schemas import INPUTS
from loanroll.sources.report_store import prior_report_location
from loanroll.sources.tables import read_parquet_table
from tests.conftest import make

DAY = _dt.date(2024, 6, 24)


def inputs_of(spark, **rows):
    return LoanInputs(**{n: make(spark, n, rows.get(n, [])) for n in LoanInputs.__dataclass_fields__})


def test_rows_carry_their_dates_as_written_unless_replaced(spark):
    pooled = dict(colend_ratio="LK", opening_dpd=5, coll_cat="A=1-30", cih_amount=Decimal(3))
    prior = [
        pooled | dict(contract_id="kept", cih_date="45467.0", bounced_date="20/06/2024"),
        pooled | dict(contract_id="kept", cih_date="45467.0", bounced_date="20/06/2024"),
        pooled | dict(contract_id="cash", cih_date="pending"), pooled | dict(contract_id="removed", cih_date="0"),
        pooled | dict(contract_id="undated removal", cih_date="0"),
        dict(contract_id="outside", colend_ratio="BC", cih_date="NA", reso_status="old", current_dpd=9),
        dict(contract_id="no pool", reso_status="older"),
    ]
    found = next_prior_report(
        inputs_of(
            spark, prior_report=prior, par=[dict(contract_id="kept", late_days=40), dict(contract_id="cash", late_days=90)],
            cih=[dict(contract_id="CASH", cih_flag="Yes", cih_amount="1,200"), dict(contract_id="cash", cih_flag="No")],
            cih_removal=[dict(contract_id="removed", cih_flag="No", cih_date="6/3/2024"), dict(contract_id="kept", cih_date="soon")],
            bounces=[dict(contract_id=c, status="add in DRR", bounce_date=DAY) for c in ("new", "new", "outside", "kept")] + [dict(contract_id="ignored", status="Ignore")],
        ),
        DAY,
    )
    assert found.columns == INPUTS["prior_report"].fieldNames()
    rows = Counter((r.contract_id, r.cih_date, r.bounced_date, r.reso_status, r.current_dpd) for r in found.collect())
    assert rows == Counter(
        {
            ("kept", "45467.0", "20/06/2024", "UNRESO", 40): 2, ("cash", "pending", None, "UNRESO", 90): 1,
            ("removed", "2024-06-03", None, "RESO", 0): 1, ("undated removal", "0", None, "RESO", 0): 1,
            ("outside", "NA", None, "old", 9): 1, ("no pool", None, None, "older", None): 1,
            ("new", None, "2024-06-24", None, None): 2,
        }
    )
    # The file's ids are upper-cased, so they only reach contracts written that way.
    upper = next_prior_report(inputs_of(spark, prior_report=[pooled | dict(contract_id="CASH", cih_date="1")], cih=[dict(contract_id="cash", cih_flag="No")]), DAY)
    assert [(r.cih_date, r.cih_flag, r.cih_amount) for r in upper.collect()] == [("2024-06-24", "No", None)]


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_rows_are_those_of_the_days_report(spark, folder, request):
    tables = request.getfixturevalue(folder)
    inputs = queries.load_inputs(spark, tables)
    found = next_prior_report(inputs, DAY).cache()
    assert not inputs.prior_report.join(found, "contract_id", "left_anti").count()
    pooled = filter_pool(found)
    same = ["contract_id", "reso_status", "reso_rate", "opening_dpd", "current_dpd", "emi_due", "cih_flag", "cih_amount", "cih_reso"]
    report = queries.report_rows(spark, tables).where("colend_ratio is not null").select(same)
    assert Counter(map(tuple, pooled.select(same).collect())) == Counter(map(tuple, report.collect()))
    found.unpersist()


def test_three_days_run_from_each_others_output(spark, odd_tables, tmp_path):
    inputs, path = queries.load_inputs(spark, odd_tables), str(tmp_path / "prior")
    contracts, counts = inputs.prior_report.select("contract_id").distinct().count(), []
    for n in range(3):
        prior = daily.carry_forward(spark, inputs, DAY + _dt.timedelta(days=n), path)
        inputs = replace(inputs, prior_report=prior)
        counts.append(prior.count())
        assert prior.select("contract_id").distinct().count() >= contracts
    daily.carry_forward(spark, inputs_of(spark, prior_report=[dict(contract_id="only")]), DAY + _dt.timedelta(days=1), path)
    read = lambda n: read_parquet_table(spark, prior_report_location(path, DAY + _dt.timedelta(days=n)), "prior_report").count()
    assert [read(1), read(2), read(3)] == [counts[0], 1, counts[2]]
