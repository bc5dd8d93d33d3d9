"""Running collections over landing folders equal the batch totals, also
after more files land and the query restarts from its checkpoint."""

from __future__ import annotations

from decimal import Decimal

from loanroll.operators.payments import collections_by_month
from loanroll.streaming import collections as streaming
from tests.compare import rows_of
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
PRIOR = [
    {"contract_id": "K1", "coll_cat": "A=1-30"},
    {"contract_id": "K1", "coll_cat": "A=1-30"},
    {"contract_id": "K2", "coll_cat": "0=CURRENT", "bounced_date": "2024-06-20"},
    {"contract_id": "K3", "coll_cat": "G=180+"},
]
FIRST = [
    {**BASE, "contract_id": "K1", "transaction_id": "T1"},
    {**BASE, "contract_id": "K2", "transaction_id": "T2"},
    {**BASE, "contract_id": "K3", "transaction_id": "T3", "payment_mode": "E-NACH"},
    {**BASE, "contract_id": "K3", "transaction_id": "T4", "payment_mode": "E-NACH"},
]
SECOND = [
    {**BASE, "contract_id": "K1", "transaction_id": "T5", "excess": None},
    {**BASE, "contract_id": "K2", "transaction_id": "T6", "received_date": day("2024-06-21")},
    {**BASE, "contract_id": "K4", "transaction_id": "T7", "payment_mode": "BT TRANSFER CASE"},
    {**BASE, "contract_id": None, "transaction_id": "T8"},
    {**BASE, "contract_id": "K4", "transaction_id": "T9", "payment_date": day("2024-05-31")},
]
HYBRID = [
    {"event_id": 1, "contract_id": "K1", "event_type": "Transaction", "event_date": "45292",
     "payment_mode": "UPI", "narration": "H1", "amount": Decimal("50")},
    {"event_id": 1, "contract_id": "K1", "event_type": "Transaction", "event_date": "45292",
     "payment_mode": "UPI", "narration": "H1", "amount": Decimal("50")},
    {"event_id": 2, "contract_id": "K5", "event_type": "fee", "event_date": "2024-06-02",
     "payment_mode": "UPI", "narration": "H2", "amount": Decimal("50")},
]


def _land(spark, folder, name, rows, files):
    make(spark, name, rows).repartition(files).write.mode("append").parquet(folder)


def _run(spark, landing, tmp, old_n, checkpoint, out):
    sums = streaming.running_sums(
        streaming.read_payment_stream(spark, f"{landing}/normal", "payments_normal", max_files_per_trigger=1),
        streaming.read_payment_stream(spark, f"{landing}/hybrid", "payments_hybrid"),
        make(spark, "old_payments_normal", old_n),
        make(spark, "old_payments_hybrid", []),
        D,
    )
    query = streaming.start_running_collections(
        sums, make(spark, "prior_report", PRIOR), out, checkpoint, available_now=True
    )
    query.awaitTermination()
    assert query.exception() is None
    return rows_of(tuple(r) for r in streaming.read_running_collections(spark, out).collect())


def _batch(spark, normal, old_n):
    out = collections_by_month(
        make(spark, "prior_report", PRIOR),
        make(spark, "payments_normal", normal),
        make(spark, "payments_hybrid", HYBRID),
        make(spark, "old_payments_normal", old_n),
        make(spark, "old_payments_hybrid", []),
        [D.replace(day=1)],
    ).drop("month_start")
    return rows_of(tuple(r) for r in out.collect())


def test_running_totals_follow_landing_files(spark, tmp_path):
    landing, checkpoint, out = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "out")
    old_n = [{"transaction_id": "T4"}]
    _land(spark, f"{landing}/normal", "payments_normal", FIRST, 2)
    _land(spark, f"{landing}/hybrid", "payments_hybrid", HYBRID, 1)
    first = _run(spark, landing, tmp_path, old_n, checkpoint, out)
    assert first == _batch(spark, FIRST, old_n)

    _land(spark, f"{landing}/normal", "payments_normal", SECOND, 3)
    second = _run(spark, landing, tmp_path, old_n, checkpoint, out)
    assert second == _batch(spark, FIRST + SECOND, old_n)
    # K1 has two prior rows, so every payment counts twice: T1 gives 2 x 100,
    # T5's instalment is null and its penalty 2 x 3, and each hybrid copy adds
    # 2 x 50. K3: only the tagged auto-debit payment counts on a deep contract.
    got = {k[0]: k[1:] for k in second}
    assert got["K1"] == ("400.00", "12.00")
    assert got["K3"] == ("100.00", "3.00")
    assert "K4" not in got

    # A folder without the marker of a finished write is still being written.
    make(spark, "cih", []).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        f"{out}/batch-999999999999"
    )
    assert rows_of(tuple(r) for r in streaming.read_running_collections(spark, out).collect()) == second
