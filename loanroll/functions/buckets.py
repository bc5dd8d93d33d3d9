"""Delinquency buckets.

Days past due fall into eight buckets (0, 1-30, 31-60, ... 151-180, above
180). The ordinal lets two buckets be compared; it is computed arithmetically
so the comparison stays a plain integer expression inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanroll import config


def bucket_index(days: Column) -> Column:
    """Bucket ordinal 0-7 of a day count; null for negative or null days."""
    top = len(config.BUCKET_LABELS) - 1
    edge = config.BUCKET_UPPER_DAYS[-1]
    return (
        F.when(days < 0, F.lit(None).cast("int"))
        .when(days > edge, F.lit(top))
        .otherwise(F.floor((days + 29) / 30).cast("int"))
    )


def label_of_index(index: Column) -> Column:
    """Bucket label of an ordinal; null stays null."""
    labels = F.array(*[F.lit(x) for x in config.BUCKET_LABELS])
    return F.when(index.isNotNull(), F.element_at(labels, index + 1))


def dpd_bucket(days: Column) -> Column:
    """Bucket label of a day count: 0 is '0=CURRENT', above 180 is 'G=180+'."""
    return label_of_index(bucket_index(days))


def bucket_ordinal(label: Column) -> Column:
    """Ordinal of an exact bucket label; null for 'H=OTR', null and any other text."""
    out = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(config.BUCKET_LABELS))):
        out = F.when(label == name, F.lit(i)).otherwise(out)
    return out
