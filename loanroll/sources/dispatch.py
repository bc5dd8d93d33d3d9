"""Reader choice by file suffix.

The suffix after the last dot picks the reader, compared case-sensitively as
the report's file naming requires; any other suffix is an error rather than a
guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanroll.sources.csv import scan_csv
from loanroll.sources.tables import conform, read_parquet_table
from loanroll.sources.workbook import read_workbook_table

# Sheet that holds each input inside a workbook; None means the first sheet.
WORKBOOK_SHEETS = {
    "prior_report": "DATA",
    "cih": "CIH",
    "bounces": "Sheet1",
    "old_payments_normal": "old payment-Normal pool",
    "old_payments_hybrid": "old payment-HYBD",
}


class UnsupportedExtensionError(ValueError):
    """The location's suffix names no known reader."""


def extension(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[-1]


def read_by_extension(spark: SparkSession, path: str, name: str, sheet: str | None = None) -> DataFrame:
    """Input ``name`` read from ``path`` by its suffix: parquet, csv or xlsx.

    ``sheet`` names a workbook's sheet where it isn't the usual one.
    """
    ext = extension(path)
    if ext == "parquet":
        return read_parquet_table(spark, path, name)
    if ext == "csv":
        return scan_csv(spark, path, name)
    if ext == "xlsx":
        return conform(read_workbook_table(spark, path, sheet or WORKBOOK_SHEETS.get(name), name), name)
    raise UnsupportedExtensionError(f"Unsupported file extension: {ext}")
