"""k-means, model scoring, silhouette and the Welch test on small built inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillwise.operators.segmentation import (
    SegmentModel,
    fit_scaler,
    label_segments,
    nearest_cluster,
    renumber_centroids,
    standardize,
)

FROZEN = SegmentModel(
    k=4,
    recency_offset=1,
    scaler={"recency": (0.0, 1.0), "frequency": (0.0, 1.0), "monetary": (0.0, 1.0)},
    centroids=((0, -0.2, -0.8, -0.8), (1, -0.5, 1.5, 1.5), (2, -0.4, 0.3, 0.3), (3, 2.0, -0.7, -0.7)),
)


def _points(spark, arr, ids=None):
    ids = ids or [f"c{i:04d}" for i in range(len(arr))]
    rows = [(i, *map(float, p)) for i, p in zip(ids, arr)]
    return spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, z_monetary double")


def test_standardize_uses_population_deviation(spark):
    rfm = spark.createDataFrame(
        [("a", 1, 5, 1.0), ("b", 2, 5, 2.0), ("c", 3, 5, 3.0), ("d", None, 1, 9.0)],
        "customer_id string, recency bigint, frequency bigint, monetary double",
    )
    scaler = fit_scaler(rfm)
    assert scaler["frequency"] == (5.0, 1.0)
    z = {r[0]: (r[1], r[2]) for r in standardize(rfm, scaler).collect()}
    assert set(z) == {"a", "b", "c"}
    assert z["a"][0] == pytest.approx(-1.224745, abs=1e-6) and z["c"][0] == pytest.approx(1.224745, abs=1e-6)
    assert z["b"] == (0.0, 0.0)


def test_nearest_centroid_with_ties_to_lower_id(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (None, 0.0, 0.0), (0.5, 0.0, 0.0)], "a double, b double, c double")
    cents = ((0, 1.0, 0.0, 0.0), (1, -1.0, 0.0, 0.0), (2, 0.0, 0.0, 0.0))
    got = [r[0] for r in df.select(nearest_cluster([F.col("a"), F.col("b"), F.col("c")], cents)).collect()]
    assert got == [2, None, 0]
    tie = ((0, 1.0, 0.0, 0.0), (1, -1.0, 0.0, 0.0))
    assert df.select(nearest_cluster([F.col("a"), F.col("b"), F.col("c")], tie)).first()[0] == 0


def test_label_segments_with_frozen_model(spark):
    rfm = spark.createDataFrame(
        [("a", 2, 0, 0.0), ("b", 0, 2, 2.0), ("c", None, 1, 1.0)],
        "customer_id string, recency bigint, frequency bigint, monetary double",
    )
    got = {r[0]: (r["cluster"], r["segment"]) for r in label_segments(rfm, FROZEN).collect()}
    assert got == {"a": (3, "At-Risk"), "b": (1, "High-Value"), "c": (None, None)}


def test_renumbering_rule():
    cents = [(0.0, 0.3, 0.3), (2.0, -0.7, -0.7), (-0.5, 1.5, 1.5), (-0.2, -0.8, -0.8)]
    assert renumber_centroids(cents) == [
        (0, -0.2, -0.8, -0.8),
        (1, -0.5, 1.5, 1.5),
        (2, 0.0, 0.3, 0.3),
        (3, 2.0, -0.7, -0.7),
    ]


def _brute_silhouette(arr, labels):
    d = np.sqrt(((arr[:, None, :] - arr[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(arr)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def _with_clusters(spark, arr, labels):
    rows = [(f"p{i}", int(l), *map(float, p)) for i, (p, l) in enumerate(zip(arr, labels))]
    return spark.createDataFrame(rows, "point_id string, cluster int, z_recency double, z_frequency double, z_monetary double")
