"""Reading the job's inputs into their canonical schemas.

Every input is read with its declared schema, never an inferred one. A source
missing a required column is rejected on the driver, from file metadata,
before any task runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanroll.schemas import INPUTS, REQUIRED


class MissingColumnsError(ValueError):
    """An input lacks columns the job reads."""


def check_columns(name: str, present: list[str]) -> None:
    missing = [c for c in REQUIRED[name] if c not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in order, cast to their types.

    Text in a column that is declared otherwise is read as in text files.

    Optional declared columns that the source lacks are added as nulls.
    """
    # Imported here because the text readers use this module's column check.
    from loanroll.sources.text_tables import typed_text

    check_columns(name, df.columns)
    types = dict(df.dtypes)
    cols = []
    for field in INPUTS[name].fields:
        if types.get(field.name) == "string" and field.dataType.simpleString() != "string":
            cols.append(typed_text(name, field).alias(field.name))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A Parquet input read with its declared schema.

    The footer schema is checked on the driver; the declared types are applied
    as casts, which Catalyst drops where the file already has the type, so
    column pruning and filter pushdown still reach the files.
    """
    return conform(spark.read.parquet(path), name)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Input ``name`` from a folder holding one ``<name>.parquet`` per input."""
    return read_parquet_table(spark, table_path(tables_dir, name), name)
