"""The exact silhouette lies between its bounds, which meet where cells are single positions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tillwise.operators.segmentation import Z_COLUMNS
from tillwise.plans import segment_reports


def made_up_points(spark, n=3000, seed=3):
    """Skewed values with some repeated positions, under two clusterings."""
    rng = np.random.default_rng(seed)
    z = np.round(np.exp(rng.normal(size=(n, 3)) * (0.3, 0.8, 1.6)) - 1, 3)
    z[:40] = z[0]
    z[40] = (2.0, -1.0, 9000.0)
    by_value, by_chance = np.digitize(z[:, 2], (0.5, 3.0)), rng.integers(0, 4, n)
    by_chance[7] = 9
    rows = [(str(i), [int(a), int(b)], *map(float, p)) for i, (a, b, p) in enumerate(zip(by_value, by_chance, z))]
    return spark.createDataFrame(rows, f"point_id string, clusters array<int>, {', '.join(f'{c} double' for c in Z_COLUMNS)}")


def test_bounds_under_the_saved_model(spark):
    tables = data_dir("sf0.01")
    exact = segment_reports.silhouette_score(spark, tables).first()
    row = segment_reports.silhouette_range(spark, tables).first()
    assert row["low"] - 1e-9 <= exact["silhouette"] <= row["high"] + 1e-9
    assert (row["customers"], row["clusters"]) == (exact["customers"], exact["clusters"])
