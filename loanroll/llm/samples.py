"""Samples of about a given size that are the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1_000_000


def hash_sample(rows: DataFrame, id_column: str, size: int) -> DataFrame:
    """All rows, or about ``size`` of them if there are more, picked by a hash of the id."""
    there = rows.count()
    if there <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(PARTS)) < PARTS * size // there)
