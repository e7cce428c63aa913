"""Reports over time, on the sample tables and on a few worked lines."""

import pytest

from tests.support import assert_same, data_dir
from tillwise.plans import customer_reports as C
from tillwise.plans import segment_reports
from tillwise.schemas import RAW_INVOICE_LINES


@pytest.fixture()
def worked(spark, scratch):
    """Made-up lines of three customers."""
    lines = [
        ("1", "1/1/2031 9:00", "7"), ("1", "1/1/2031 9:00", "7"), ("2", "1/4/2031 8:59", "7"), ("3", "3/1/2031 9:00", "7"),
        ("4", "2/1/2031 9:00", "8"), ("5", "junk", "8"), ("6", "junk", "9"), (None, "1/31/2031 9:00", "8.0"),
    ]
    by_name = [
        {"invoice_no": i, "stock_code": "A", "description": "Mug", "quantity": 1, "invoice_date": d, "unit_price": 1.0, "customer_id": c, "country": "UK"}
        for i, d, c in lines
    ]
    rows = [tuple(r[f] for f in RAW_INVOICE_LINES.fieldNames()) for r in by_name]
    spark.createDataFrame(rows, RAW_INVOICE_LINES).write.parquet(f"{scratch}/invoice_lines.parquet")
    return scratch


def test_worked_intervals_and_cohorts(spark, worked):
    intervals = {tuple(r) for r in C.repeat_purchase_interval(spark, worked).collect()}
    assert intervals == {("7", 3, (2 + 56) / 2), ("8", 1, None), ("9", 0, None)}
    cohorts = {tuple(r) for r in C.cohort_retention(spark, worked).collect()}
    assert cohorts == {("2031-01", 0, 2, 2, 1.0), ("2031-01", 1, 1, 2, 0.5), ("2031-01", 2, 1, 2, 0.5)}


def test_reports_match_sql(spark):
    assert_same(C.repeat_purchase_interval(spark, data_dir()), C.REPEAT_PURCHASE_INTERVAL_SQL, data_dir())
    assert_same(C.cohort_retention(spark, data_dir()), C.COHORT_RETENTION_SQL, data_dir())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_segment_history_matches_sql(spark, scale):
    assert_same(C.segment_history(spark, data_dir(scale)), C.SEGMENT_HISTORY_SQL, data_dir(scale))


def test_segment_migration(spark):
    moved = C.segment_migration(spark, data_dir()).collect()
    newest = {r["customer_id"]: r["segment"] for r in segment_reports.label_segments(spark, data_dir()).collect()}
    assert moved and all(r["new_segment"] == newest[r["customer_id"]] != r["old_segment"] for r in moved)
    for r in moved:
        assert r["customers"] == sum((m["old_segment"], m["new_segment"]) == (r["old_segment"], r["new_segment"]) for m in moved)
