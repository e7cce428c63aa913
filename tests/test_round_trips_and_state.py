"""Streams read every file, and jobs reuse or renew what they saved."""

import datetime as dt
import os
import shutil
import time

from pyspark.sql import functions as F

from tests.support import data_dir
from tillwise.operators.rfm import customer_rfm
from tillwise.operators.segments import segment_distribution
from tillwise.plans import line_reports, sales_reports
from tillwise.session import job_dir, list_dir


def test_ingest_writes_the_table_that_reports_read(spark, scratch):
    shutil.copy(data_dir() + "/invoice_lines.parquet", scratch)
    line_reports.ingest_invoice_lines(spark, scratch)
    written = list_dir(spark, job_dir(spark, "typed_lines_by_input"))
    assert sales_reports.monthly_sales(spark, scratch).count() > 0
    assert list_dir(spark, job_dir(spark, "typed_lines_by_input")) == written


def test_last_representable_day_is_a_valid_sale(spark):
    rows = [("1", "a", dt.datetime(9999, 12, 31, 12), 5), ("2", "b", dt.datetime(9999, 12, 30, 13), 7)]
    lines = spark.createDataFrame(rows, "customer_id string, invoice_no string, invoice_date timestamp_ntz, total_price int")
    recency = {r["customer_id"]: r["recency"] for r in customer_rfm(lines).select("customer_id", "recency").collect()}
    assert recency == {"1": 1, "2": 1}


def test_distribution_rounds_once(spark):
    segment = F.when(F.col("id") < 3000, "Regular").otherwise("Occasional").alias("segment")
    shares = {r["segment"]: r["percent"] for r in segment_distribution(spark.range(2_000_003).select(segment)).collect()}
    assert shares == {"Regular": 0.1, "Occasional": 99.9}
    quarter = spark.range(2000).select(F.when(F.col("id") < 5, "a").when(F.col("id") < 20, "b").otherwise("c").alias("segment"))
    assert {r["segment"]: r["percent"] for r in segment_distribution(quarter).collect()} == {"a": 0.2, "b": 0.8, "c": 99.0}
