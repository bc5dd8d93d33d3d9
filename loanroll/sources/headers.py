"""Raw spreadsheet headers and their canonical column names.

Sources spell headers in mixed case with spaces. They are normalised the way
the report always has: lower-cased; for the cash-in-hand file also stripped,
with spaces turned into underscores. The normalised header is then mapped to
the canonical name. Canonical names map to themselves, so already-clean files
read unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

# Normalised raw header → canonical name, per input.
RAW_HEADERS: dict[str, dict[str, str]] = {
    "prior_report": {
        "cl contract id": "contract_id",
        "coll cat": "coll_cat",
        "risk cat": "risk_cat",
        "opn dpd": "opening_dpd",
        "current pos": "current_pos",
        "opn pos": "opening_pos",
        "emi": "emi_due",
        "installment date": "installment_date",
        "colend ratio": "colend_ratio",
        "cih (y/n)": "cih_flag",
        "cih date": "cih_date",
        "cihamt": "cih_amount",
        "bounced date": "bounced_date",
        "reso status": "reso_status",
        "reso rate": "reso_rate",
        "current dpd": "current_dpd",
        "cih reso": "cih_reso",
    },
    "par": {
        "cl contract id": "contract_id",
        "total late days": "late_days",
        "ageing for par": "ageing_for_par",
        "installment amount": "installment_amount",
        "instalment due date": "due_date",
        "ageing of days": "ageing_of_days",
    },
    "payments_normal": {
        "contract id": "contract_id",
        "transaction id": "transaction_id",
        "payment date": "payment_date",
        "reciept date": "received_date",
        "payment mode": "payment_mode",
        "principal paid": "principal",
        "interest paid": "interest",
        "charges paid": "charges",
    },
    "payments_hybrid": {"event_date": "event_date"},
    "old_payments_normal": {"transaction id": "transaction_id"},
    "cih": {
        "cl_contract_id": "contract_id",
        "cih_tag": "cih_flag",
        "totl_cih/collx_month": "cih_amount",
    },
    "cih_removal": {"lender_id": "contract_id", "cih_tag": "cih_flag"},
    "manual_reso": {"lender_id": "contract_id", "date": "override_date"},
    "manual_unreso": {"lender_id": "contract_id", "date": "override_date"},
    "bounces": {"loan_id": "contract_id", "drr status": "status"},
}

# Inputs whose headers are also stripped and have spaces turned into underscores.
UNDERSCORED = {"cih"}


def normalize_headers(names: Iterable[str], underscore: bool = False) -> list[str]:
    """Lower-cased headers; with ``underscore`` also stripped, spaces as ``_``."""
    out = []
    for n in names:
        n = n.lower()
        if underscore:
            n = n.strip().replace(" ", "_")
        out.append(n)
    return out


def canonical_headers(name: str, names: Iterable[str]) -> list[str]:
    """Canonical column names for the raw headers of input ``name``.

    In the cash-in-hand file the raw ``cih_amount`` column is not the
    published amount (that is ``totl_cih/collx_month``), so it is renamed out
    of the way before the mapping.
    """
    mapping = RAW_HEADERS.get(name, {})
    normalised = normalize_headers(names, underscore=name in UNDERSCORED)
    if name == "cih" and "totl_cih/collx_month" in normalised:
        normalised = ["raw_cih_amount" if n == "cih_amount" else n for n in normalised]
    return [mapping.get(n, n) for n in normalised]


def rename_to_canonical(df, name: str):
    """``df`` with its raw headers normalised and mapped to canonical names."""
    return df.toDF(*canonical_headers(name, df.columns))
