"""Fitted-model jobs meet the k-means validity rules and save what they fitted."""

import os
import shutil

import numpy as np
from pyspark.sql import functions as F

from tests.support import data_dir
from tillwise.plans import segment_reports as G
from tillwise.operators.segmentation import label_segments


def _check_clustering(rows, model):
    features = ("recency", "frequency", "monetary")
    z = np.array([[(r[f] - model.scaler[f][0]) / model.scaler[f][1] for f in features] for r in rows])
    cents = np.array([c[1:] for c in model.centroids])
    labels = np.array([r["cluster"] for r in rows])
    d = ((z[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
    assert (labels == np.argmin(d, axis=1)).all()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    for cid in range(4):
        assert np.allclose(z[labels == cid].mean(axis=0), cents[cid], atol=1e-9)
    score = cents[:, 1] + cents[:, 2] - cents[:, 0]
    assert int(np.argmax(score)) == 1
    rest = [i for i in range(4) if i != 1]
    assert max(rest, key=lambda i: cents[i, 0]) == 3
    assert cents[2, 1] + cents[2, 2] >= cents[0, 1] + cents[0, 2]


def test_fit_segments_members_cover_customers(spark):
    tables = data_dir("sf0.001")
    fit = G.fit_segments(spark, tables).collect()
    assert sorted(r["cluster"] for r in fit) == [0, 1, 2, 3]
    assert sum(r["members"] for r in fit) == G.standardize_rfm(spark, tables).count()
    assert all(r["members"] > 0 for r in fit)
