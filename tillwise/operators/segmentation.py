"""Customer segmentation model: standardisation, nearest-centroid assignment and names.

A fitted model is tiny (three scaler entries and k centroids), so it is held on the
driver and applied as literal column expressions: scoring a customer table is one
narrow projection with no join and no shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("recency", "frequency", "monetary")
Z_COLUMNS = tuple(f"z_{f}" for f in FEATURES)

# Segment names of the analysis notebook, by cluster id.
NOTEBOOK_SEGMENT_NAMES = {0: "Occasional", 1: "High-Value", 2: "Regular", 3: "At-Risk"}
# Segment names shown by the scoring app, by cluster id; other ids are "Unknown".
APP_SEGMENT_NAMES = {0: "Occasional Shopper", 1: "High-Value Customer", 2: "Regular Buyer", 3: "At-Risk Customer"}
APP_DEFAULT_SEGMENT = "Unknown"


@dataclass(frozen=True)
class SegmentModel:
    """Standardisation (feature -> (mean, scale)) and centroids (cluster, z_r, z_f, z_m)."""

    k: int
    recency_offset: int
    scaler: dict[str, tuple[float, float]]
    centroids: tuple[tuple[int, float, float, float], ...]
    model_id: int | None = None
    saved_at: dt.datetime | None = field(default=None, compare=False)

    def centroid_map(self) -> dict[int, tuple[float, float, float]]:
        return {c[0]: (c[1], c[2], c[3]) for c in self.centroids}


def model_from_row(row) -> SegmentModel:
    scaler = {e["feature"]: (float(e["mean"]), float(e["scale"])) for e in row["scaler"]}
    cents = tuple(
        sorted(
            (int(c["cluster"]), float(c["z_recency"]), float(c["z_frequency"]), float(c["z_monetary"]))
            for c in row["centroids"]
        )
    )
    return SegmentModel(
        k=int(row["k"]),
        recency_offset=int(row["recency_offset"]),
        scaler=scaler,
        centroids=cents,
        model_id=row["model_id"],
        saved_at=row["saved_at"],
    )


def newest_model(models: DataFrame) -> SegmentModel | None:
    """The saved model with the latest saved_at (ties: higher model_id), or None."""
    rows = models.orderBy(F.desc("saved_at"), F.desc("model_id")).limit(1).collect()
    return model_from_row(rows[0]) if rows else None


def scaler_stats(rfm: DataFrame) -> DataFrame:
    """Population mean and deviation of R, F and M over customers with a recency.

    One row per feature: mean, scale (the deviation, or 1 when it is 0) and customers.
    """
    dated = rfm.filter(F.col("recency").isNotNull())
    aggs = []
    for f in FEATURES:
        v = F.col(f).cast("double")
        aggs += [F.avg(v).alias(f"{f}_mean"), F.stddev_pop(v).alias(f"{f}_std")]
    one = dated.agg(F.count(F.lit(1)).alias("customers"), *aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"{f}_mean").alias("mean"),
                F.when(F.col(f"{f}_std") == 0, F.lit(1.0)).otherwise(F.col(f"{f}_std")).alias("scale"),
            )
            for f in FEATURES
        ]
    )
    return one.select(F.inline(entries), "customers")


def fit_scaler(rfm: DataFrame) -> dict[str, tuple[float, float]]:
    """Scaler statistics collected to the driver (three rows)."""
    rows = scaler_stats(rfm).collect()
    if not rows or rows[0]["customers"] == 0:
        raise ValueError("no customer with a recency to standardise")
    return {r["feature"]: (float(r["mean"]), float(r["scale"])) for r in rows}


def z_columns(scaler: dict[str, tuple[float, float]]) -> list[Column]:
    """z = (value − mean) / scale for each feature, as literal arithmetic."""
    out = []
    for f in FEATURES:
        mean, scale = scaler[f]
        out.append(((F.col(f).cast("double") - F.lit(mean)) / F.lit(scale)).alias(f"z_{f}"))
    return out


def standardize(rfm: DataFrame, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    """Customers with a recency and their z-values."""
    return rfm.filter(F.col("recency").isNotNull()).select("customer_id", *z_columns(scaler))


def squared_distance(zs: list[Column], centre: tuple[float, float, float]) -> Column:
    total = None
    for z, c in zip(zs, centre):
        term = (z - F.lit(c)) * (z - F.lit(c))
        total = term if total is None else total + term
    return total


def nearest_cluster(zs: list[Column], centroids: tuple[tuple[int, float, float, float], ...]) -> Column:
    """Id of the nearest centroid (Euclidean), ties to the lower id; null if any z is null.

    array_min over (squared distance, id) structs orders by distance, then id.
    """
    candidates = F.array(
        *[F.struct(squared_distance(zs, c[1:]).alias("d"), F.lit(c[0]).alias("cluster")) for c in centroids]
    )
    ok = None
    for z in zs:
        ok = z.isNotNull() if ok is None else ok & z.isNotNull()
    return F.when(ok, F.array_min(candidates)["cluster"]).cast("int")


def assigned_distance(zs: list[Column], cluster: Column, centroids) -> Column:
    """Squared distance from the z-values to the centroid of the given cluster."""
    expr = None
    for c in centroids:
        branch = squared_distance(zs, c[1:])
        expr = F.when(cluster == c[0], branch) if expr is None else expr.when(cluster == c[0], branch)
    return expr


def segment_name(cluster: Column, names: dict[int, str], default: str | None = None) -> Column:
    """Segment name of a cluster id from a literal map; ``default`` for other ids."""
    mapping = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    name = F.try_element_at(mapping, cluster)
    return F.coalesce(name, F.lit(default)) if default is not None else name


def assign(rfm: DataFrame, model: SegmentModel) -> DataFrame:
    """RFM rows with their z-values and nearest cluster under the model (narrow)."""
    zs = z_columns(model.scaler)
    scored = rfm.select("*", *zs)
    z = [F.col(c) for c in Z_COLUMNS]
    return scored.withColumn("cluster", nearest_cluster(z, model.centroids))


def label_segments(
    rfm: DataFrame, model: SegmentModel, names: dict[int, str] = NOTEBOOK_SEGMENT_NAMES, default: str | None = None
) -> DataFrame:
    """Each customer's cluster under the model and its segment name; customers without a
    recency get a null cluster and segment. ``monetary_exact`` is kept where it is given."""
    out = assign(rfm, model)
    exact = [c for c in ("monetary_exact",) if c in rfm.columns]
    return out.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "cluster",
        F.when(F.col("cluster").isNotNull(), segment_name(F.col("cluster"), names, default)).alias("segment"),
        *exact,
    )


def renumber_centroids(centres: list[tuple[float, float, float]]) -> list[tuple[int, float, float, float]]:
    """Give centroids stable, meaningful ids.

    For four clusters: the highest z_f + z_m − z_r is 1 (High-Value); of the rest the
    highest z_r is 3 (At-Risk); of the last two the higher z_f + z_m is 2 (Regular) and
    the other 0 (Occasional). Other k: ids by descending z_f + z_m − z_r.
    """
    def value(c):
        return c[1] + c[2] - c[0]

    idx = list(range(len(centres)))
    if len(centres) != 4:
        order = sorted(idx, key=lambda i: (-value(centres[i]), i))
        return [(new, *centres[old]) for new, old in enumerate(order)]
    high = max(idx, key=lambda i: (value(centres[i]), -i))
    rest = [i for i in idx if i != high]
    risk = max(rest, key=lambda i: (centres[i][0], -i))
    last = [i for i in rest if i != risk]
    regular = max(last, key=lambda i: (centres[i][1] + centres[i][2], -i))
    occasional = [i for i in last if i != regular][0]
    ids = {high: 1, risk: 3, regular: 2, occasional: 0}
    return sorted((ids[i], *centres[i]) for i in idx)
