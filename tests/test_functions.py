"""Column functions on hand-built rows, including malformed values."""

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillwise.functions.dates import calendar_parts, month_period, parse_invoice_date, weekday_name
from tillwise.functions.money import line_total, to_price
from tillwise.functions.text import normalize_customer_id, null_if_missing

DATES = [
    ("2/11/2031 8:28", dt.datetime(2031, 2, 11, 8, 28)),
    ("02/03/2031 08:05", dt.datetime(2031, 2, 3, 8, 5)),
    ("12/12/2032 14:59", dt.datetime(2032, 12, 12, 14, 59)),
    ("2031-09-09 12:32:36", dt.datetime(2031, 9, 9, 12, 32, 36)),
    ("2/29/2032 10:15", dt.datetime(2032, 2, 29, 10, 15)),
    ("2/29/2031 10:15", None),
    ("2/30/2032 10:15", None),
    ("13/13/2031 9:00", None),
    ("00/00/0000 0:00", None),
    ("2031-13-01 08:00:00", None),
    ("2031-01-05 08:00:60", None),
    ("2031-1-5 08:00:00", None),
    ("1/1/1900 0:00:61", None),
    ("31.12.2031 10:00", None),
    ("1/1/2031 24:00", None),
    ("1/1/2031 8:00\n", None),
    (" 1/1/2031 8:00", None),
    ("tbc", None),
    ("", None),
    (None, None),
]


def test_parse_invoice_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(parse_invoice_date(F.col("t"))).collect()]
    assert got == [want for _, want in DATES]


def test_strict_parse_raises(spark):
    df = spark.createDataFrame([("1/1/2031 8:00",), ("tbc",)], "t string")
    with pytest.raises(PySparkException):
        df.select(parse_invoice_date(F.col("t"), "raise").alias("d")).collect()
    ok = spark.createDataFrame([("1/1/2031 8:00",), (None,)], "t string")
    assert ok.select(parse_invoice_date(F.col("t"), "raise")).count() == 2


def test_missing_tokens_and_customer_ids(spark):
    values = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "Na", " NA", "12000.0", "12000", "12.0.0", "x.0", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    missing = [r[0] for r in df.select(null_if_missing(F.col("v"))).collect()]
    assert missing == [None] * 7 + ["Na", " NA", "12000.0", "12000", "12.0.0", "x.0", None]
    ids = [r[0] for r in df.select(normalize_customer_id(F.col("v"))).collect()]
    assert ids == [None] * 7 + ["Na", " NA", "12000", "12000", "12.0", "x", None]


def test_prices_and_line_totals(spark):
    rows = [(3, 4.9399999999999995), (2, float("nan")), (-2, 2.5), (0, 1.0), (5, None), (1, -483.75), (7, 1e30)]
    df = spark.createDataFrame(rows, "q bigint, p double")
    out = df.select(to_price(F.col("p")).alias("p"), F.col("q")).select(
        "p", line_total(F.col("q"), F.col("p")).alias("t")
    ).collect()
    prices = [None if r["p"] is None else float(r["p"]) for r in out]
    assert prices == [4.94, None, 2.5, 1.0, None, -483.75, None]
    totals = [None if r["t"] is None else float(r["t"]) for r in out]
    assert totals == [14.82, None, -5.0, 0.0, None, -483.75, None]
    assert not any(isinstance(p, float) and math.isnan(p) for p in prices)


def test_calendar_columns(spark):
    df = spark.createDataFrame([("2031-03-02 23:59:00",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("ts")
    )
    row = df.select(*[c.alias(n) for n, c in calendar_parts(F.col("ts")).items()], month_period(F.col("ts")), weekday_name(F.col("ts"))).first()
    assert tuple(row)[:5] == (2031, 3, 2, 23, dt.date(2031, 3, 2))
    assert tuple(row)[5:] == ("2031-03", "Sunday")


def test_whole_days_ignore_the_session_time_zone(spark):
    from tillwise.operators.rfm import add_days, whole_days_between

    rows = [
        ("2031-03-08 12:00:00", "2031-03-09 11:00:00", 0),
        ("2031-03-08 12:00:00", "2031-03-09 12:00:00", 1),
        ("2031-03-08 23:59:59", "2031-03-10 00:00:00", 1),
        ("2031-03-09 01:30:00", "2031-03-09 03:30:00", 0),
        ("2031-11-01 12:00:00", "2031-11-02 12:00:00", 1),
        ("2031-01-02 10:00:00", "2031-01-01 11:00:00", -1),
    ]
    df = spark.createDataFrame(rows, "a string, b string, d int").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"), "d"
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Australia/Lord_Howe"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(whole_days_between(F.col("a"), F.col("b"))).collect()]
            assert got == [r[2] for r in rows], zone
            shifted = df.select(add_days(F.col("a"), 1).alias("s")).first()["s"]
            assert shifted == dt.datetime(2031, 3, 9, 12, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_strict_parse_fails_exactly_when_invalid_texts_exist(spark):
    from tests.support import data_dir
    from tillwise.plans.line_reports import invalid_invoice_dates

    tables = data_dir("sf0.001")
    report = invalid_invoice_dates(spark, tables)
    if report.count() > 0:
        with pytest.raises(PySparkException):
            invalid_invoice_dates(spark, tables, fail_on_invalid=True)
    else:
        assert invalid_invoice_dates(spark, tables, fail_on_invalid=True).count() == 0
