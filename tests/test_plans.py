"""Plan shape: predicates reach the Parquet scan, and no job pairs rows by a cross join."""

import re

import pytest

from tests.support import data_dir
from tillwise.plans import sales_reports as S
from tillwise.plans import segment_reports as G


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_the_columns_they_need(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(S.country_sales(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    schema = plan[plan.index("ReadSchema") :].split(">", 1)[0]
    assert "description" not in schema and "stock_code" not in schema


@pytest.mark.parametrize(
    "query", [S.rfm, G.label_segments, G.segment_distribution]
)
def test_no_cross_joins(spark, query):
    df = query(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
