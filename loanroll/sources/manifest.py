"""The run manifest: one row per report date naming that day's input files.

A hand-kept sheet may list a date more than once; the first row by sheet
position wins. Dates are matched as the exact text ``yyyy-MM-dd``.
"""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Manifest column → the input it locates. ``ots`` names a folder or a workbook
# holding both old-payment lists.
LOCATION_COLUMNS = {
    "input_drr": "prior_report",
    "par_report": "par",
    "cih": "cih",
    "bounce_file": "bounces",
    "payment": "payments_normal",
    "hybd": "payments_hybrid",
}
OLD_PAYMENTS_COLUMN = "ots"
OLD_PAYMENT_INPUTS = ("old_payments_normal", "old_payments_hybrid")
# Hand-kept correction tabs, exported beside the manifest rather than listed in it.
CONTROL_INPUTS = ("cih_removal", "manual_reso", "manual_unreso")


class ManifestError(LookupError):
    """The manifest has no row for the requested report date."""


def first_match(manifest: DataFrame) -> DataFrame:
    """The lowest-``row_no`` row for each distinct ``drr_for_date`` text.

    A grouped ``min`` over a struct led by ``row_no`` keeps whole rows and
    combines map-side, so a date listed many times costs one row per task.
    """
    others = [c for c in manifest.columns if c not in ("drr_for_date", "row_no")]
    best = F.min(F.struct("row_no", *others)).alias("_first")
    return manifest.groupBy("drr_for_date").agg(best).select(
        "drr_for_date", *[F.col(f"_first.{c}").alias(c) for c in others], F.col("_first.row_no").alias("row_no")
    )


def rows_for_date(manifest: DataFrame, report_date: _dt.date) -> DataFrame:
    return manifest.where(F.col("drr_for_date") == report_date.isoformat())


def resolve_run_inputs(manifest: DataFrame, report_date: _dt.date) -> Row:
    """The first manifest row for the date; raises ``ManifestError`` if there is none."""
    row = rows_for_date(manifest, report_date).orderBy("row_no").limit(1).collect()
    if not row:
        raise ManifestError(f"run manifest has no row for {report_date.isoformat()}")
    return row[0]


def valid_report_dates(manifest: DataFrame) -> DataFrame:
    """Distinct ``drr_for_date`` values that are valid ``yyyy-MM-dd`` dates, as ``report_date``."""
    text = F.col("drr_for_date")
    parsed = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )
    return manifest.select(parsed.alias("report_date")).where("report_date IS NOT NULL").distinct()


def _join(root: str | None, location: str) -> str:
    if root is None or "://" in location or location.startswith("/"):
        return location
    return posixpath.join(root, location)


def run_locations(row: Row, root: str | None, control_dir: str, control_suffix: str = "parquet") -> dict[str, str]:
    """File location of every input for a manifest row.

    Relative locations are taken under ``root``. The old payments
    are one workbook (``.xlsx``) with a sheet per list, or a folder with one
    ``<input>.parquet`` per list. The control folder holds one
    ``<input>.<control_suffix>`` per list: ``csv`` for exported tabs.
    """
    values = row.asDict()
    missing = [c for c in (*LOCATION_COLUMNS, OLD_PAYMENTS_COLUMN) if not values.get(c)]
    if missing:
        raise ManifestError(
            f"manifest row {values.get('row_no')} for {values.get('drr_for_date')} "
            f"has no location for: {', '.join(missing)}"
        )
    out = {name: _join(root, values[col]) for col, name in LOCATION_COLUMNS.items()}
    ots = _join(root, values[OLD_PAYMENTS_COLUMN])
    for name in OLD_PAYMENT_INPUTS:
        out[name] = ots if ots.endswith(".xlsx") else posixpath.join(ots, f"{name}.parquet")
    for name in CONTROL_INPUTS:
        out[name] = posixpath.join(control_dir, f"{name}.{control_suffix}")
    return out
