"""Hand-derived cases of the date, number, text and bucket rules."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanroll.functions import buckets, dates, numbers, text
from tests.conftest import day


def _eval(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v")).alias("out")).collect()]


@pytest.mark.parametrize(
    "report_date, remaining_from_eve, has_31, window",
    [
        ("2024-06-24", 7, False, ("2024-06-01", "2024-06-30")),
        ("2024-06-30", 1, False, ("2024-06-01", "2024-07-31")),
        ("2024-07-01", 0, True, ("2024-07-01", "2024-07-31")),
        ("2024-07-24", 8, True, ("2024-07-01", "2024-07-31")),
    ],
)
def test_report_date_rules(spark, report_date, remaining_from_eve, has_31, window):
    d = F.lit(day(report_date))
    start, end = dates.month_window(d)
    row = spark.range(1).select(
        dates.days_remaining_in_month(dates.as_of_date(d)).alias("rem"),
        dates.is_31_day_month(d).alias("has31"),
        start.alias("start"),
        end.alias("end"),
    ).first()
    assert row["rem"] == remaining_from_eve
    assert row["has31"] is has_31
    assert (row["start"], row["end"]) == (day(window[0]), day(window[1]))


def test_days_remaining_counts_leap_years(spark):
    got = _eval(spark, [_dt.date(2024, 2, 28), _dt.date(2023, 2, 28), _dt.date(2024, 12, 31)],
                dates.days_remaining_in_month, "date")
    assert got == [1, 0, 0]


def test_convert_to_date(spark):
    raw = ["45467", "45467.9", "0", "06/07/2024", "24/06/2024", "junk", "NA", "", " 2024-06-05 ", None]
    assert _eval(spark, raw, dates.convert_to_date) == [
        day("2024-06-24"), day("2024-06-24"), day("1899-12-30"), day("2024-06-07"),
        day("2024-06-24"), None, None, None, day("2024-06-05"), None,
    ]


def test_parse_date_rejects_numbers_and_bad_days(spark):
    raw = ["2024-6-5", "6/7/2024", "13/07/2024", "2024-02-30", "45467", "31/31/2024", "2024-06-24 10:00"]
    assert _eval(spark, raw, dates.parse_date) == [
        day("2024-06-05"), day("2024-06-07"), day("2024-07-13"), None, None, None, None,
    ]


def test_text_that_goes_on_in_a_new_line_is_no_date_or_number(spark):
    raw = ["45467\n", "2024-06-05\n", "6/7/2024\n"]
    assert _eval(spark, raw, dates.convert_to_date) == [None] * 3
    assert _eval(spark, raw, numbers.to_number) == [None] * 3
    assert _eval(spark, raw, numbers.to_int) == [None] * 3


def test_to_number(spark):
    raw = ["1,234.50", "0", " 7,055 ", "", "abc", "-2.675", "1.005", "1, 234", None]
    assert _eval(spark, raw, numbers.to_number) == [
        Decimal("1234.50"), Decimal("0.00"), Decimal("7055.00"), None, None,
        Decimal("-2.68"), Decimal("1.01"), None, None,
    ]


def test_to_int_truncates_toward_zero(spark):
    raw = ["45467.5", "-2.7", "2024-06-24", "N/A", "-0.5", "99999999999", " 12 "]
    assert _eval(spark, raw, numbers.to_int) == [45467, -2, None, None, 0, None, 12]


def test_require_int_fails_on_text(spark):
    df = spark.createDataFrame([("12",), ("twelve",)], "v string")
    with pytest.raises(Exception, match="late_days is not a number"):
        df.select(numbers.require_int(F.col("v"), "late_days")).collect()


def test_text_predicates(spark):
    modes = ["E-NACH", "Enach", " pdc", None, "UPI"]
    assert _eval(spark, modes, lambda c: text.contains_text(c, "nach")) == [True, True, False, False, False]
    cats = ["G=180+", "H=OTR", "g=180+", None]
    assert _eval(spark, cats, lambda c: text.in_list(c, ["G=180+", "H=OTR"])) == [True, True, False, False]
    assert _eval(spark, ["80:20\u00a0 ", " LK "], text.ascii_trim) == ["80:20\u00a0", "LK"]


def test_buckets(spark):
    days = [0, 1, 30, 31, 60, 61, 90, 91, 120, 121, 150, 151, 180, 181, 5000, -1, None]
    assert _eval(spark, days, buckets.dpd_bucket, "int") == [
        "0=CURRENT", "A=1-30", "A=1-30", "B=31-60", "B=31-60", "C=61-90", "C=61-90",
        "D=91-120", "D=91-120", "E=121-150", "E=121-150", "F=151-180", "F=151-180",
        "G=180+", "G=180+", None, None,
    ]
    labels = ["0=CURRENT", "G=180+", "H=OTR", "a=1-30", None]
    assert _eval(spark, labels, buckets.bucket_ordinal) == [0, 7, None, None, None]
