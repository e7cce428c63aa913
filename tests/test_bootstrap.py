"""Intervals against a plain bootstrap, for very uneven values."""

import numpy as np
import pytest

from tillwise.operators import bootstrap
from tillwise.operators.bootstrap import mean_differences


@pytest.mark.parametrize("block", [bootstrap.BLOCK, 40])
def test_intervals_match_a_plain_bootstrap(spark, monkeypatch, block):
    monkeypatch.setattr(bootstrap, "BLOCK", block)
    rng = np.random.default_rng(3)
    groups = {"A": rng.lognormal(3, 2, 400), "B": np.append(rng.lognormal(1, 1, 29), 5000.0), "a": rng.normal(5, 1, 12), "tiny": np.ones(9)}
    rows = [(name, i, float(v)) for name, values in groups.items() for i, v in enumerate(values)]
    rows = [(name, 1000 * len(name) + i, v) for name, i, v in rows] + [(None, 1, 2.0), ("A", 2, None)]
    found = mean_differences(spark.createDataFrame(rows, "name string, key bigint, value double").repartition(5)).collect()
    assert sorted((r["a"], r["b"]) for r in found) == [("A", "B"), ("A", "a"), ("A", "tiny"), ("B", "a"), ("B", "tiny"), ("a", "tiny")]
    for r in found:
        a, b = groups[r["a"]], groups[r["b"]]
        assert (r["n_a"], r["n_b"]) == (len(a), len(b))
        assert r["difference"] == pytest.approx(a.mean() - b.mean())
        if r["b"] == "tiny":
            assert r["low"] is None and r["high"] is None
            continue
        means = [rng.choice(v, (40_000, len(v))).mean(axis=1) for v in (a, b)]
        drawn = means[0] - means[1]
        assert (drawn < r["low"]).mean() <= 0.035 and (drawn <= r["low"]).mean() >= 0.015
        assert (drawn > r["high"]).mean() <= 0.035 and (drawn >= r["high"]).mean() >= 0.015


def test_one_group_and_no_rows(spark):
    values = spark.createDataFrame([("A", 1, 2.0)], "name string, key bigint, value double")
    assert mean_differences(values).count() == 0 and mean_differences(values.limit(0)).count() == 0
