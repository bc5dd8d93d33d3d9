"""Excel workbooks (xlsx) decoded on the executors.

An xlsx file is a zip of XML parts and cannot be split, so workbooks are read
as whole binary files and decoded one file per task with ``mapInArrow``: a
directory of many workbooks decodes in parallel. Each sheet row becomes
``(path, sheet, row_no, cells)`` with every cell as text, shared and inline
strings resolved and skipped cells as null. The first row of each file is its
header.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from loanroll.schemas import INPUTS
from loanroll.sources import headers, tables
from loanroll.sources.headers import canonical_headers
from loanroll.sources.tables import check_columns
from loanroll.sources.text_tables import conform_text

# The decoder runs in Python workers; shipping these modules with the task means
# executors need no separate install of the package.
for _module in (sys.modules[__name__], headers, tables):
    cloudpickle.register_pickle_by_value(_module)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_ROW, _CELL, _VALUE, _TEXT = (f"{_MAIN}{tag}" for tag in ("row", "c", "v", "t"))

SHEET_ROWS = StructType(
    [
        StructField("path", StringType()),
        StructField("sheet", StringType()),
        StructField("row_no", IntegerType()),
        StructField("cells", ArrayType(StringType())),
    ]
)


class SheetNotFoundError(KeyError):
    """A workbook has no sheet of the requested name."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


class _Columns(dict):
    """Letters of a cell's reference -> the column's index; None if they aren't letters.

    A sheet has few columns and many cells.
    """

    def __missing__(self, letters: str) -> int | None:
        index = self[letters] = _column_index(letters) if _CELL_REF.match(f"{letters}1") else None
        return index


def _text(node: ET.Element) -> str:
    return "".join([t.text or "" for t in node.iter(_TEXT)])


def _sheet_part(book: zipfile.ZipFile, sheet: str | None) -> tuple[str, str]:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheets = [(s.get("name"), s.get(f"{_DOC_REL}id")) for s in workbook.iter(f"{_MAIN}sheet")]
    if not sheets:
        raise SheetNotFoundError("workbook has no sheets")
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s[0] == sheet), None)
    if chosen is None:
        raise SheetNotFoundError(f"no sheet named {sheet!r}; sheets are {[s[0] for s in sheets]}")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == chosen[1])
    part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return chosen[0], part


def plain_number(text: str) -> str:
    """A stored number without exponent: 7.0000000000000007E-2 is how a sheet keeps 0.07."""
    if "e" not in text.lower():
        return text
    return format(Decimal(repr(float(text))).normalize(), "f")


def decode_sheet(content: bytes, sheet: str | None) -> Iterator[tuple[str, int, list[str | None]]]:
    """Rows of one sheet of an xlsx file as ``(sheet, row_no, cells)``."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        name, part = _sheet_part(book, sheet)
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            sst = ET.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{_MAIN}si")]
        with book.open(part) as stream:
            next_row, columns = 1, _Columns()
            for _, row in ET.iterparse(stream):
                if row.tag != _ROW:
                    continue
                row_no = int(row.get("r") or next_row)
                next_row = row_no + 1
                cells: list[str | None] = []
                for i, c in enumerate(row.iter(_CELL)):
                    ref = c.get("r") or ""
                    letters = ref.rstrip("0123456789")
                    col = columns[letters] if letters != ref else None
                    if col is None:
                        col = i
                    kind = c.get("t")
                    if kind == "inlineStr":
                        value = _text(c)
                    elif (v := c.find(_VALUE)) is None or v.text is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    else:
                        value = plain_number(v.text) if kind in (None, "n") else v.text
                    if col == len(cells):
                        cells.append(value)
                        continue
                    cells.extend([None] * (col + 1 - len(cells)))
                    cells[col] = value
                yield name, row_no, cells
                row.clear()


# Decoded rows are handed back to Spark in Arrow batches of at most this many
# rows, so a very long sheet never sits in one batch.
BATCH_ROWS = 8192

_SHEET_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("sheet", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
    ]
)


def _decoder(sheet: str | None, first_row_only: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = {"path": [], "sheet": [], "row_no": [], "cells": []}
        for batch in batches:
            for p, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                for name, row_no, cells in decode_sheet(content, sheet):
                    out["path"].append(p)
                    out["sheet"].append(name)
                    out["row_no"].append(row_no)
                    out["cells"].append(cells)
                    if len(out["path"]) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pydict(out, schema=_SHEET_ARROW)
                        out = {k: [] for k in out}
                    if first_row_only:
                        break
        if out["path"]:
            yield pa.RecordBatch.from_pydict(out, schema=_SHEET_ARROW)

    return decode


def _files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of every xlsx file under ``path``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )


def scan_workbook_sheet(
    spark: SparkSession, path: str, sheet: str | None = None, first_row_only: bool = False
) -> DataFrame:
    """Every row of the named sheet (or the first) of every xlsx file under ``path``.

    With ``first_row_only`` each file stops after its first row, its header,
    so reading the headers parses only the start of each sheet.
    """
    return _files(spark, path).mapInArrow(_decoder(sheet, first_row_only), SHEET_ROWS)


def _table_decoder(sheet: str | None, name: str):
    """Decodes sheets into the declared columns of input ``name``, each file by its own header."""
    columns = INPUTS[name].fieldNames()
    schema = pa.schema([(c, pa.string()) for c in columns])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, header = [], None
                for _, _, cells in decode_sheet(content.as_py(), sheet):
                    if header is None:
                        header = canonical_headers(name, [c or "" for c in cells])
                        check_columns(name, header)
                        places = [header.index(c) if c in header else None for c in columns]
                        continue
                    rows.append([cells[p] if p is not None and p < len(cells) else None for p in places])
                    if len(rows) == BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], schema=schema)
                        rows = []
                if header is None:
                    check_columns(name, [])
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], schema=schema)

    return decode


def read_workbook_table(spark: SparkSession, path: str, sheet: str | None, name: str) -> DataFrame:
    """Input ``name`` from workbook sheets, typed to its declared schema.

    Files may order their columns differently: the task that decodes a file places its
    cells by the file's own header. So every workbook is read once, and nothing about it
    reaches the driver. A file without the sheet or a required column fails the job.
    """
    text = ", ".join(f"`{c}` string" for c in INPUTS[name].fieldNames())
    return conform_text(_files(spark, path).mapInArrow(_table_decoder(sheet, name), text), name)
