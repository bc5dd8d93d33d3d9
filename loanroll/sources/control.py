"""Hand-kept control tabs exported as CSV with a header row.

Values stay text exactly as typed (no trimming or parsing); empty cells read
as null. Each row gets ``row_no``, its position among the data lines from 1,
which first-match lookups rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanroll.sources.csv import read_text_csv

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_row_position(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Number rows 1, 2, ... in scan order without a global sort or one-task window.

    Each task numbers its own rows; a table of per-partition counts, one row
    per partition and so bounded, gives each partition its offset.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )


def scan_control_table(spark: SparkSession, path: str) -> DataFrame:
    """A control tab's rows as text, with their sheet position as ``row_no``."""
    raw = read_text_csv(spark, path)
    text_cols = [F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c) for c in raw.columns]
    return with_row_position(raw.select(*text_cols))
