"""Canonical schemas of the job's inputs and its published report.

Readers bring each source to these names and types once, so every rule sees
typed snake_case columns. ``REQUIRED`` lists the columns the job reads; an
input that lacks one is rejected before any work starts.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)
S = StringType()
I = IntegerType()
D = DateType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


PRIOR_REPORT = _struct(
    ("contract_id", S),
    ("coll_cat", S),
    ("risk_cat", S),
    ("opening_dpd", I),
    ("current_pos", MONEY),
    ("opening_pos", MONEY),
    ("emi_due", MONEY),
    ("installment_date", D),
    ("colend_ratio", S),
    ("cih_flag", S),
    ("cih_date", S),
    ("cih_amount", MONEY),
    ("bounced_date", S),
    ("reso_status", S),
    ("reso_rate", S),
    ("current_dpd", I),
    ("cih_reso", S),
)

PAR = _struct(
    ("contract_id", S),
    ("late_days", I),
    ("ageing_for_par", S),
    ("installment_amount", MONEY),
    ("due_date", D),
    ("ageing_of_days", S),
)

PAYMENTS_NORMAL = _struct(
    ("transaction_id", S),
    ("contract_id", S),
    ("payment_date", D),
    ("received_date", D),
    ("payment_mode", S),
    ("narration", S),
    ("principal", MONEY),
    ("interest", MONEY),
    ("excess", MONEY),
    ("charges", MONEY),
)

PAYMENTS_HYBRID = _struct(
    ("event_id", LongType()),
    ("contract_id", S),
    ("event_type", S),
    ("event_date", S),
    ("payment_mode", S),
    ("narration", S),
    ("amount", MONEY),
)

OLD_PAYMENTS_NORMAL = _struct(("transaction_id", S))
OLD_PAYMENTS_HYBRID = _struct(("narration", S))

CIH = _struct(
    ("contract_id", S),
    ("cih_flag", S),
    ("cih_amount", S),
    ("bucket", S),
    ("payment_mode", S),
    ("transaction_date", S),
    ("pool", S),
)

CIH_REMOVAL = _struct(
    ("contract_id", S),
    ("cih_flag", S),
    ("cih_amount", S),
    ("cih_date", S),
    ("date_of_request", S),
)

MANUAL_LIST = _struct(("contract_id", S), ("override_date", S))

BOUNCES = _struct(
    ("contract_id", S),
    ("status", S),
    ("bounce_date", D),
    ("bounce_amount", MONEY),
    ("bounce_reason", S),
)

RUN_MANIFEST = _struct(
    ("drr_for_date", S),
    ("input_drr", S),
    ("par_report", S),
    ("cih", S),
    ("bounce_file", S),
    ("payment", S),
    ("ots", S),
    ("hybd", S),
    ("row_no", I),
)

INPUTS: dict[str, StructType] = {
    "prior_report": PRIOR_REPORT,
    "par": PAR,
    "payments_normal": PAYMENTS_NORMAL,
    "payments_hybrid": PAYMENTS_HYBRID,
    "old_payments_normal": OLD_PAYMENTS_NORMAL,
    "old_payments_hybrid": OLD_PAYMENTS_HYBRID,
    "cih": CIH,
    "cih_removal": CIH_REMOVAL,
    "manual_reso": MANUAL_LIST,
    "manual_unreso": MANUAL_LIST,
    "bounces": BOUNCES,
    "run_manifest": RUN_MANIFEST,
}

# Columns the job reads from each input; the rest may be absent.
REQUIRED: dict[str, tuple[str, ...]] = {
    "prior_report": (
        "contract_id", "coll_cat", "risk_cat", "opening_dpd", "current_pos", "opening_pos",
        "emi_due", "installment_date", "colend_ratio", "cih_flag", "cih_date", "cih_amount",
        "bounced_date",
    ),
    "par": ("contract_id", "late_days", "ageing_for_par"),
    "payments_normal": (
        "transaction_id", "contract_id", "payment_date", "received_date", "payment_mode",
        "narration", "principal", "interest", "excess", "charges",
    ),
    "payments_hybrid": (
        "event_id", "contract_id", "event_type", "event_date", "payment_mode", "narration",
        "amount",
    ),
    "old_payments_normal": ("transaction_id",),
    "old_payments_hybrid": ("narration",),
    "cih": ("contract_id", "cih_flag", "cih_amount"),
    "cih_removal": ("contract_id", "cih_flag", "cih_amount", "cih_date"),
    "manual_reso": ("contract_id", "override_date"),
    "manual_unreso": ("contract_id", "override_date"),
    "bounces": ("contract_id", "status"),
    "run_manifest": (
        "drr_for_date", "input_drr", "par_report", "cih", "bounce_file", "payment", "ots",
        "hybd",
    ),
}

# The published daily report, in column order.
REPORT = _struct(
    ("contract_id", S),
    ("coll_cat", S),
    ("risk_cat", S),
    ("reso_status", S),
    ("reso_rate", S),
    ("opening_dpd", I),
    ("current_dpd", I),
    ("current_pos", MONEY),
    ("opening_pos", MONEY),
    ("emi_due", MONEY),
    ("installment_date", D),
    ("colend_ratio", S),
    ("cih_flag", S),
    ("cih_date", D),
    ("cih_amount", MONEY),
    ("cih_reso", S),
    ("projected_dpd", I),
    ("emi_collected", MONEY),
    ("lpp_collected", MONEY),
)
REPORT_COLUMNS = tuple(f.name for f in REPORT.fields)

# Corrected contract list: the report's contract columns before collections.
CORRECTED_COLUMNS = (
    "contract_id", "coll_cat", "risk_cat", "reso_rate", "opening_dpd", "current_dpd",
    "current_pos", "opening_pos", "emi_due", "installment_date", "colend_ratio", "cih_flag",
    "cih_date", "cih_amount", "cih_reso", "projected_dpd", "cih_reso_reason",
)

BOOLEAN = BooleanType()
