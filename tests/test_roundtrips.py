"""Model tables, model store and the CSV export read back unchanged."""

import datetime as dt

from pyspark.sql import functions as F

from tillwise.operators.segmentation import SegmentModel, label_segments, newest_model

MODEL = SegmentModel(
    k=4,
    recency_offset=1,
    scaler={"recency": (90.5, 100.25), "frequency": (5.5, 7.0), "monetary": (2000.0, 9000.0)},
    centroids=((0, -0.2, -0.8, -0.8), (1, -0.5, 1.5, 1.5), (2, -0.4, 0.3, 0.3), (3, 2.0, -0.7, -0.7)),
)


def test_newest_model_breaks_ties_by_id(spark):
    t = dt.datetime(2032, 1, 1)
    rows = [
        (7, t, 4, 1, [("recency", 0.0, 1.0), ("frequency", 0.0, 1.0), ("monetary", 0.0, 1.0)], [(0, 0.0, 0.0, 0.0)]),
        (9, t, 4, 0, [("recency", 0.0, 1.0), ("frequency", 0.0, 1.0), ("monetary", 0.0, 1.0)], [(0, 0.0, 0.0, 0.0)]),
    ]
    from tillwise.schemas import SEGMENT_MODELS

    assert newest_model(spark.createDataFrame(rows, SEGMENT_MODELS)).model_id == 9
