"""CSV inputs with a header row, such as the hybrid ledger export.

Files are read as text with RFC 4180 quoting (a quote inside a quoted value is
doubled) and multi-line values, then typed to the input's declared schema;
no schema is ever inferred. Multi-line CSV cannot be split inside a file, so
the read parallelises across files. All files of a read must have the same
header: Spark takes columns by position, so a file with another order or a
missing column fails the read instead of shifting values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanroll.sources.headers import rename_to_canonical
from loanroll.sources.text_tables import conform_text


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column of the CSV files at ``path`` as text, cells untrimmed."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def scan_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Input ``name`` from CSV files in its declared schema.

    Headers are normalised and mapped to canonical names; a missing declared
    column fails before any task runs.
    """
    return conform_text(rename_to_canonical(read_text_csv(spark, path), name), name)
