"""Business literals of the daily collections report.

Every rule that compares against a fixed label, phrase or number reads it
from here, so a change in the lending book's conventions is a one-line edit.
"""

from __future__ import annotations

import datetime as _dt

# Report date used when a job is started without one.
DEFAULT_REPORT_DATE = _dt.date(2024, 6, 24)

# Session setting that overrides DEFAULT_REPORT_DATE for the query entry points.
REPORT_DATE_CONF = "spark.loanroll.reportDate"

# Co-lending pools the report covers, compared exactly: 'LK', and '80:20'
# followed by one no-break space (U+00A0), as the pool sheet spells it.
POOLS = ("LK", "80:20\u00a0")

# Delinquency bucket labels in order; the position is the bucket ordinal.
BUCKET_LABELS = (
    "0=CURRENT",
    "A=1-30",
    "B=31-60",
    "C=61-90",
    "D=91-120",
    "E=121-150",
    "F=151-180",
    "G=180+",
)
# Upper edge in days of each bucket but the last; above the last edge is G=180+.
BUCKET_UPPER_DAYS = (0, 30, 60, 90, 120, 150, 180)
CURRENT_BUCKET = "0=CURRENT"

# Collection categories treated as deep delinquency: 180+ days and one-time
# restructuring.
DEEP_CATEGORIES = ("G=180+", "H=OTR")
# A deep contract opened above this many days is judged on the projection alone...
DEEP_OPENING_MIN_DPD = 180
# ...and counts as resolved when the projection is below this.
DEEP_RESOLVED_BELOW_DPD = 90

# Risk label whose contracts are unresolved unless they sit in the exempt category.
WATCH_RISK = "A=1-7"
WATCH_EXEMPT_CATEGORY = "A=1-30"

# Opening days past due that lose one projected day in 31-day months.
MONTH_EDGE_DPD = (30, 60, 90, 120, 150, 180)

# Labels written by the classification and correction steps.
RESO = "RESO"
UNRESO = "UNRESO"
CIH = "CIH"
ROLL_NORMAL = "NORM"
ROLL_STABLE = "STAB"
ROLL_FLOW = "FLOW"
ROLL_BACK = "ROLLBACK"
MANUAL_RESO = "reso"
MANUAL_UNRESO = "unreso"
MANUAL_RESO_REASON = "manual reso"
MANUAL_UNRESO_REASON = "manual unreso"
# Cash-in-hand flag value, compared lower-cased, that marks a contract as CIH.
CIH_YES = "yes"

# Bounce status, compared lower-cased and untrimmed, that adds a contract.
BOUNCE_ADD_STATUS = "add in drr"

# Normal-feed payment mode dropped as a balance transfer (case-sensitive).
BALANCE_TRANSFER_MODE = "BT TRANSFER CASE"
# Narration phrase, matched case-insensitively, of relief-fund credits.
RELIEF_FUND_PHRASE = "Ex-gratia Interest Relief Fund"
# Hybrid ledger event type, compared lower-cased and untrimmed, that is a payment.
TRANSACTION_EVENT = "transaction"
# Auto-debit payment modes: exactly 'pdc', or any mode containing 'nach'
# (both compared lower-cased).
CHEQUE_MODE = "pdc"
AUTO_DEBIT_MARKER = "nach"

# Raw cash-in-hand date text that means "no date".
NO_CIH_DATE = "0"

# Spreadsheet serial day zero.
SERIAL_EPOCH = _dt.date(1899, 12, 30)
# Largest serial that is still a valid calendar date (9999-12-31).
MAX_SERIAL_DAY = 2958465

# CSV cells read as missing, as a spreadsheet export writes them.
NULL_TOKENS = ("", "NA", "N/A", "#N/A")
