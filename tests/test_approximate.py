"""Approximate reports stay within their error bounds of the exact ones."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tillwise.plans import sales_reports as S


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, scale):
    tables = data_dir(scale)
    exact = {r["country"]: r["invoices"] for r in S.country_sales(spark, tables).collect()}
    est = {r["country"]: r["invoices_estimate"] for r in S.approx_country_invoices(spark, tables).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v
    exact_m = {r["month"]: r["customers"] for r in S.monthly_active_customers(spark, tables).collect()}
    est_m = {r["month"]: r["customers_estimate"] for r in S.approx_monthly_active_customers(spark, tables).collect()}
    assert set(est_m) == set(exact_m)
    for k, v in exact_m.items():
        assert abs(est_m[k] - v) <= 0.05 * v
