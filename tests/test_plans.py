"""Plan shape of the daily report over Parquet."""

from __future__ import annotations

import re

from loanroll.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_stays_in_the_jvm(spark, tables):
    plan = _plan(queries.report_rows(spark, tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    assert ", true, 0" not in plan, "global sort"


def test_payment_month_filter_reaches_the_scan(spark, tables):
    plan = _plan(queries.combine_collections(spark, tables))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "payment_date" in line]
    assert scans
    for scan in scans:
        pushed = scan.split("PushedFilters: [", 1)[1]
        assert "IsNotNull(payment_date)" in pushed and "GreaterThanOrEqual(p" in pushed


def test_collections_presum_before_the_prior_report_join(spark, tables):
    for query in (queries.combine_collections, queries.sum_normal_payments, queries.union_by_name):
        lines = query(spark, tables)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        depth = lambda line: len(line) - len(line.lstrip(" :+-"))
        join = next(i for i, line in enumerate(lines) if "_prior_contract_id" in line and "Join LeftOuter" in line)
        sums = [i for i, line in enumerate(lines) if "Aggregate [contract_id#" in line and "received_date" in line]
        assert sums and all(i > join for i in sums[:1]) and depth(lines[sums[0]]) > depth(lines[join])


def test_roll_matrix_reads_no_payments(spark, tables):
    assert "payments_" not in _plan(queries.roll_matrix(spark, tables))


def test_no_broadcast_is_forced_when_tables_are_large(spark, tables):
    # With size-based broadcasts off, as when every side is large, the report
    # must plan as shuffled joins only: nothing in it forces a broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(queries.report_rows(spark, tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" not in plan
    assert "SortMergeJoin" in plan


def test_prior_report_reduced_to_profiles_before_the_payment_join(spark, tables):
    plan = queries.combine_collections(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "count(1) AS _copies" in plan


def test_collections_join_reuses_the_contract_partitioning(spark, tables):
    # Only the small hand-kept lists may broadcast, as on a large book: the
    # contracts are shuffled by id for the PAR join and that partitioning
    # carries through to the collections join, so no exchange is keyed on the
    # report month and the contracts are shuffled once.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8000")
    try:
        plan = _plan(queries.report_rows(spark, tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in exchanges if "report_date" in line]
    # The contracts' id attribute is the left key of the PAR join; a second
    # shuffle of the contracts would be a second exchange on that attribute.
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    par_join = next(j for j in joins if "_t_contract_id" not in j and "_prior_contract_id" not in j)
    contract_key = re.search(r"SortMergeJoin \[(contract_id#\d+)\]", par_join).group(1)
    assert any(f"[{contract_key}], [_t_contract_id" in j for j in joins)
    assert len([e for e in exchanges if f"hashpartitioning({contract_key}," in e]) == 1
