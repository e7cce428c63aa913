"""Model jobs and silhouettes equal their SQL restatements on the sample tables."""

import pytest

from tests.support import assert_same, data_dir
from tillwise.plans import segment_reports as G


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silhouettes(spark, scale):
    tables = data_dir(scale)
    assert_same(G.silhouette_score(spark, tables), G.SILHOUETTE_SCORE_SQL, tables, places=9)
    assert_same(G.silhouette_sampled(spark, tables), G.SILHOUETTE_SAMPLED_SQL, tables, places=9)
