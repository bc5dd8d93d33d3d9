"""Readers and the report sink: round trips in fresh folders."""

from __future__ import annotations

import io
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from loanroll.sources.csv import read_text_csv
from loanroll.sources.tables import conform
from loanroll.sources.workbook import plain_number
from loanroll.operators.dating import REPORT_DATE
from loanroll.plans import daily, queries
from loanroll.schemas import INPUTS, REPORT_COLUMNS
from loanroll.sources import control, csv, dispatch, manifest, report_store, tables, workbook
from tests.conftest import day, make


def test_csv_round_trip_keeps_text_and_reads_null_tokens(spark, tmp_path):
    # Made-up ledger rows for the test, including a quoted, multi-line narration.
    path = tmp_path / "hybrid.csv"
    path.write_text(
        "event_id,contract_id,event_type,event_date,payment_mode,narration,amount\n"
        '1,LN1,Transaction,45467.5,UPI,"line one\nline ""two""",1234.50\n'
        "2,NA,#N/A,N/A, ,,0.10\n"
    )
    rows = csv.scan_csv(spark, str(path), "payments_hybrid").orderBy("event_id").collect()
    assert rows[0]["narration"] == 'line one\nline "two"'
    assert rows[0]["amount"] == Decimal("1234.50") and rows[0]["event_date"] == "45467.5"
    assert (rows[1]["contract_id"], rows[1]["event_type"], rows[1]["event_date"]) == (None, None, None)
    assert rows[1]["payment_mode"] == " " and rows[1]["narration"] is None


def test_csv_missing_column_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("event_id,contract_id\n1,LN1\n")
    with pytest.raises(tables.MissingColumnsError, match="event_type"):
        csv.scan_csv(spark, str(path), "payments_hybrid")


def test_par_late_days_text_must_be_numbers(spark, tmp_path):
    path = tmp_path / "par.csv"
    path.write_text("cl contract id,total late days,ageing for par\nLN1,12,PAR\nLN2,twelve,PAR\n")
    df = csv.scan_csv(spark, str(path), "par")
    with pytest.raises(Exception, match="late_days is not a number"):
        df.collect()


def _xlsx(sheets: dict[str, list[list]]) -> bytes:
    """A small workbook with shared strings, inline strings, numbers and skipped cells."""
    shared = []
    parts = {}
    for i, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for r, values in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(values):
                ref = f"{chr(65 + c)}{r}"
                if v is None:
                    continue
                if isinstance(v, str) and v.startswith("inline:"):
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v[7:]}</t></is></c>')
                elif isinstance(v, str):
                    shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = (
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f'<sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
        )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet_tags = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1)
    )
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns}><sheets>{sheet_tags}</sheets></workbook>")
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{sst}</sst>')
        for k, v in parts.items():
            z.writestr(k, v)
    return buf.getvalue()


def test_workbook_sheets_decode_and_type(spark, tmp_path):
    book = _xlsx(
        {
            "Notes": [["ignored"]],
            "Sheet1": [
                ["LOAN_ID", "DRR STATUS", "bounce_amount", "bounce_date"],
                ["LN1", "inline:Add in DRR", 12.5, 45467],
                ["LN2", None, "1,000", "2024-06-20"],
            ],
        }
    )
    (tmp_path / "a.xlsx").write_bytes(book)
    (tmp_path / "b.xlsx").write_bytes(book)
    raw = workbook.scan_workbook_sheet(spark, str(tmp_path), "Sheet1").collect()
    assert len(raw) == 6 and {r["sheet"] for r in raw} == {"Sheet1"}
    first = workbook.scan_workbook_sheet(spark, str(tmp_path / "a.xlsx")).collect()
    assert [r["cells"] for r in first] == [["ignored"]]
    df = workbook.read_workbook_table(spark, str(tmp_path), "Sheet1", "bounces")
    got = sorted((r["contract_id"], r["status"], r["bounce_amount"], r["bounce_date"]) for r in df.collect())
    assert got == [
        ("LN1", "Add in DRR", Decimal("12.50"), day("2024-06-24")),
        ("LN1", "Add in DRR", Decimal("12.50"), day("2024-06-24")),
        ("LN2", None, Decimal("1000.00"), day("2024-06-20")),
        ("LN2", None, Decimal("1000.00"), day("2024-06-20")),
    ]
    with pytest.raises(Exception, match="no sheet named"):
        workbook.scan_workbook_sheet(spark, str(tmp_path), "Missing").collect()


def test_long_sheet_and_header_pass(spark, tmp_path):
    n = workbook.BATCH_ROWS * 2 + 7
    rows = [["LOAN_ID", "DRR STATUS", "bounce_amount"]] + [
        [f"inline:LN{i}", "inline:Add in DRR", i] for i in range(n)
    ]
    (tmp_path / "long.xlsx").write_bytes(_xlsx({"Sheet1": rows}))
    # Columns in another order in a second file.
    (tmp_path / "short.xlsx").write_bytes(
        _xlsx({"Sheet1": [["bounce_amount", "DRR STATUS", "LOAN_ID"], [5, "inline:Ignore", "inline:S1"]]})
    )
    heads = workbook.scan_workbook_sheet(spark, str(tmp_path), "Sheet1", first_row_only=True).collect()
    assert sorted((r["row_no"], tuple(r["cells"])) for r in heads) == [
        (1, ("LOAN_ID", "DRR STATUS", "bounce_amount")),
        (1, ("bounce_amount", "DRR STATUS", "LOAN_ID")),
    ]
    raw = workbook.scan_workbook_sheet(spark, str(tmp_path), "Sheet1")
    assert raw.count() == n + 3
    df = workbook.read_workbook_table(spark, str(tmp_path), "Sheet1", "bounces")
    got = {r["contract_id"]: (r["status"], r["bounce_amount"]) for r in df.collect()}
    assert len(got) == n + 1
    assert got["LN0"] == ("Add in DRR", Decimal("0.00"))
    assert got[f"LN{n - 1}"] == ("Add in DRR", Decimal(n - 1))
    assert got["S1"] == ("Ignore", Decimal("5.00"))


def test_reader_by_extension(spark, tmp_path, tables):
    with pytest.raises(dispatch.UnsupportedExtensionError, match="Unsupported file extension: XLSX"):
        dispatch.read_by_extension(spark, str(tmp_path / "cih.XLSX"), "cih")
    df = dispatch.read_by_extension(spark, f"{tables}/bounces.parquet", "bounces")
    assert df.columns == ["contract_id", "status", "bounce_date", "bounce_amount", "bounce_reason"]


def test_control_tab_positions(spark, tmp_path):
    lines = ["drr_for_date,input_drr"] + [f"2024-06-{i:02d},p{i}" for i in range(1, 31)] + ["2024-06-24,"]
    (tmp_path / "tab.csv").write_text("\n".join(lines) + "\n")
    rows = control.scan_control_table(spark, str(tmp_path / "tab.csv")).orderBy("row_no").collect()
    assert [r["row_no"] for r in rows] == list(range(1, 32))
    assert rows[0]["drr_for_date"] == "2024-06-01" and rows[-1]["input_drr"] is None


def test_control_positions_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").cast("string").alias("v"))
    rows = control.with_row_position(df).collect()
    assert sorted((int(r["v"]) + 1, r["row_no"]) for r in rows) == [(i, i) for i in range(1, 1001)]


def test_manifest_first_match_and_missing_date(spark, tables):
    m = queries._t(spark, tables, "run_manifest")
    row = manifest.resolve_run_inputs(m, day("2024-06-24"))
    assert row["row_no"] == min(r["row_no"] for r in m.where("drr_for_date = '2024-06-24'").collect())
    with pytest.raises(manifest.ManifestError):
        manifest.resolve_run_inputs(m, day("2023-01-01"))


def test_write_report_replaces_only_its_dates(spark, tmp_path):
    out = str(tmp_path / "reports")
    cols = {c: F.lit(None).cast(t.dataType) for c, t in zip(REPORT_COLUMNS, report_store_schema())}

    def report(ids, d):
        base = spark.createDataFrame([(i,) for i in ids], "cid string")
        return base.select(
            *[F.col("cid").alias(c) if c == "contract_id" else v.alias(c) for c, v in cols.items()],
            F.lit(d).alias(REPORT_DATE),
        )

    d1, d2 = day("2024-06-24"), day("2024-06-25")
    report_store.write_report(report(["A", "B"], d1), out, [d1])
    report_store.write_report(report(["C"], d2), out, [d2])
    report_store.write_report(report(["D"], d1), out, [d1])
    got = sorted((r["contract_id"], r[REPORT_DATE]) for r in report_store.read_report(spark, out, [d1, d2]).collect())
    assert got == [("C", d2), ("D", d1)]
    with pytest.raises(report_store.EmptyReportError):
        report_store.write_report(report([], d2), out, [d2])
    assert [r["contract_id"] for r in report_store.read_report(spark, out, [d2]).collect()] == ["C"]
    staging = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "report-staging")
    assert not os.path.isdir(staging) or os.listdir(staging) == []


def report_store_schema():
    from loanroll.schemas import REPORT

    return REPORT.fields


def test_daily_job_from_manifest(spark, tmp_path, tables):
    m = queries._t(spark, tables, "run_manifest")
    located = m.withColumns(
        {
            **{col: F.lit(f"{tables}/{name}.parquet") for col, name in manifest.LOCATION_COLUMNS.items()},
            "ots": F.lit(tables),
        }
    )
    out = str(tmp_path / "daily")
    published = daily.run_daily_report(spark, located, "2024-06-24", out, control_dir=tables)
    direct = queries.report_rows(spark, tables)
    assert sorted(map(tuple, published.select(*REPORT_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, direct.collect()), key=repr
    )
    with pytest.raises(manifest.ManifestError):
        daily.run_daily_report(spark, located, "2023-01-01", out, control_dir=tables)
    no_prior = located.withColumn("input_drr", F.lit(None).cast("string"))
    with pytest.raises(manifest.ManifestError, match="input_drr"):
        daily.run_daily_report(spark, no_prior, "2024-06-24", out, control_dir=tables)


def test_daily_inputs_from_workbooks_and_exported_tabs(spark, tmp_path):
    """Made-up rows: both old-payment lists in one workbook, payments on a dated sheet, hand-kept lists as CSV."""
    fields = {f.name: None for f in INPUTS["payments_normal"].fields} | {"contract_id": "LN1", "transaction_id": "T1", "excess": 0.07}
    (tmp_path / "old.xlsx").write_bytes(
        _xlsx({"old payment-HYBD": [["narration"], ["N1"]], "old payment-Normal pool": [["transaction id"], ["T1"]]})
    )
    (tmp_path / "pay.xlsx").write_bytes(_xlsx({"Notes": [["x"]], "Day 24": [list(fields), list(fields.values())]}))
    (tmp_path / "cih_removal.csv").write_text("contract_id,cih_flag,cih_amount,cih_date\nLN1,No,5,2024-06-03\n")
    for name in ("manual_reso", "manual_unreso"):
        (tmp_path / f"{name}.csv").write_text("contract_id,override_date\nLN2,2024-06-04\n")
    for name in ("prior_report", "par", "cih", "bounces", "payments_hybrid"):
        make(spark, name, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    row = Row(**{c: f"{n}.parquet" for c, n in manifest.LOCATION_COLUMNS.items()} | {"payment": "pay.xlsx", "ots": "old.xlsx"})
    locations = manifest.run_locations(row, str(tmp_path), str(tmp_path), "csv")
    found = daily.load_run_inputs(spark, locations, {"payments_normal": "Day 24"})
    assert found.old_payments_normal.first().transaction_id == "T1"
    assert found.old_payments_hybrid.first().narration == "N1"
    assert found.payments_normal.first().excess == Decimal("0.07")
    assert found.cih_removal.first().contract_id == "LN1"
    assert found.manual_unreso.first().contract_id == "LN2"


def test_missing_required_parquet_column(spark, tmp_path):
    path = str(tmp_path / "prior_report.parquet")
    make(spark, "prior_report", [{"contract_id": "A"}]).drop("coll_cat").write.parquet(path)
    with pytest.raises(tables.MissingColumnsError, match="coll_cat"):
        tables.read_parquet_table(spark, path, "prior_report")


def test_csv_files_with_another_column_order_fail(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    (folder / "a.csv").write_text("contract_id,cih_flag\nLN1,Yes\n")
    (folder / "b.csv").write_text("cih_flag,contract_id\nNo,LN2\n")
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_text_csv(spark, str(folder)).collect()


def test_stored_numbers_lose_their_exponent():
    assert [plain_number(t) for t in ("7.0000000000000007E-2", "1.5e3", "45467", "0.07")] == ["0.07", "1500", "45467", "0.07"]


def test_late_days_text_in_parquet_is_read_like_other_text(spark):
    par = lambda days: conform(spark.createDataFrame([("LN1", days, "PAR", None, None, None)], "contract_id string, late_days string, ageing_for_par string, installment_amount string, due_date string, ageing_of_days string"), "par")
    assert par("12.0").first().late_days == 12
    with pytest.raises(Exception, match="late_days"):
        par("twelve").collect()
