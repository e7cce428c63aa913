"""Reports under the newest saved model equal their SQL restatements."""

import pytest

from tests.support import assert_same, data_dir, duckdb_rows
from tillwise.plans import segment_reports as R

CASES = [
    ("label_segments", R.label_segments, R.LABEL_SEGMENTS_SQL, False),
    ("segment_members", R.segment_members, R.SEGMENT_MEMBERS_SQL, False),
    ("cluster_summary", R.cluster_summary, R.CLUSTER_SUMMARY_SQL, False),
    ("segment_distribution", R.segment_distribution, R.SEGMENT_DISTRIBUTION_SQL, True),
    ("segment_inertia", R.segment_inertia, R.SEGMENT_INERTIA_SQL, False),
    ("segment_monthly_revenue", R.segment_monthly_revenue, R.SEGMENT_MONTHLY_REVENUE_SQL, False),
    ("segment_top_products", R.segment_top_products, R.SEGMENT_TOP_PRODUCTS_SQL, False),
    ("segment_gender_mix", R.segment_gender_mix, R.SEGMENT_GENDER_MIX_SQL, False),
    ("rfm_scaler_stats", R.rfm_scaler_stats, R.RFM_SCALER_STATS_SQL, False),
    ("standardize_rfm", R.standardize_rfm, R.STANDARDIZE_RFM_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_segment_report_matches_sql(spark, scale, name, query, sql, ordered):
    tables = data_dir(scale)
    assert_same(query(spark, tables), sql, tables, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (R.welch_ttest_spend, R.WELCH_TTEST_SPEND_SQL),
        (R.welch_ttest_recency_gender, R.WELCH_TTEST_RECENCY_GENDER_SQL),
    ],
)
def test_welch_matches_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    got = query(spark, tables).first()
    _, rows = duckdb_rows(sql, tables)
    n_a, n_b, t, dof = rows[0]
    assert (got["n_a"], got["n_b"]) == (n_a, n_b)
    if t is None:
        assert got["t"] is None
    else:
        assert got["t"] == pytest.approx(t, rel=1e-9)
        assert got["dof"] == pytest.approx(dof, rel=1e-9)
        assert 0.0 <= got["p_value"] <= 1.0
