"""Typing of inputs that arrive as text (CSV exports, workbooks, control tabs).

Spreadsheet exports carry every value as text. Each declared column is read
with a converter that tolerates spreadsheet habits: money may have thousands
commas, dates may be serial numbers, and missing cells may be written
``NA``, ``N/A`` or ``#N/A``, but for the hand-kept lists, which are taken as typed. PAR late days are the exception: text that is
not a number fails the job, because reading it as missing would call a late
contract current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, LongType, StringType, StructField

from loanroll import config
from loanroll.functions.dates import convert_to_date
from loanroll.functions.numbers import require_int, to_int, to_number
from loanroll.schemas import INPUTS
from loanroll.sources.tables import check_columns

# Columns whose unreadable text must stop the job.
STRICT_INTEGERS = {("par", "late_days")}
# Hand-kept lists, whose text is never taken for a missing value.
AS_TYPED = {"cih_removal", "manual_reso", "manual_unreso"}


def null_tokens(c: Column) -> Column:
    """Text with the spreadsheet missing-value tokens read as null; spaces kept."""
    return F.when(c.isin(list(config.NULL_TOKENS)), F.lit(None).cast(StringType())).otherwise(c)


def empty_to_null(c: Column) -> Column:
    """Text with empty cells read as null and all else as typed."""
    return F.when(c != "", c)


def from_text(c: Column, data_type: DataType, strict_name: str | None = None) -> Column:
    if isinstance(data_type, StringType):
        return c
    if isinstance(data_type, DecimalType):
        return to_number(c).cast(data_type)
    if isinstance(data_type, IntegerType):
        return require_int(c, strict_name) if strict_name else to_int(c)
    if isinstance(data_type, LongType):
        return F.when(F.trim(c).rlike(r"^[+-]?[0-9]+\z"), F.trim(c).try_cast(LongType()))
    if isinstance(data_type, DateType):
        return convert_to_date(c)
    return c.try_cast(data_type)


def typed_text(name: str, field: StructField) -> Column:
    """A text column of input ``name`` read as its declared type."""
    strict = f"{name}.{field.name}" if (name, field.name) in STRICT_INTEGERS else None
    missing = empty_to_null if name in AS_TYPED else null_tokens
    value = from_text(missing(F.col(field.name).cast("string")), field.dataType, strict)
    return value.cast(field.dataType)


def conform_text(df: DataFrame, name: str) -> DataFrame:
    """All-text ``df`` brought to the declared schema of input ``name``."""
    check_columns(name, df.columns)
    cols = []
    for field in INPUTS[name].fields:
        if field.name in df.columns:
            value = typed_text(name, field)
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)
