"""Reports over labelled customers: cluster profiles, segment shares, members,
inertia and segment-level sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_period
from tillwise.operators.segmentation import SegmentModel, Z_COLUMNS, assigned_distance, z_columns


def _exact_mean(col: str, scale: int = 10):
    return F.avg(F.col(col).cast(f"decimal(38,{scale})"))


def cluster_summary(labelled: DataFrame) -> DataFrame:
    """Mean unscaled R, F and M per non-empty cluster, to two places with ties to even.

    Means are taken in decimal so the rounding sees the exact value. ``labelled`` may
    carry ``monetary_exact`` (the decimal spend); otherwise the double is used.
    """
    money = "monetary_exact" if "monetary_exact" in labelled.columns else "monetary"
    return (
        labelled.filter(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(
            F.bround(_exact_mean("recency"), 2).cast("double").alias("recency"),
            F.bround(_exact_mean("frequency"), 2).cast("double").alias("frequency"),
            F.bround(_exact_mean(money, 8), 2).cast("double").alias("monetary"),
            F.count(F.lit(1)).alias("customers"),
        )
    )


def segment_distribution(labelled: DataFrame) -> DataFrame:
    """Customers per segment and their share in percent (one place, ties to even), largest first."""
    named = labelled.filter(F.col("segment").isNotNull())
    counts = named.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    # The total comes from the per-segment counts (a few rows); the subquery shares the
    # counts' exchange, so the customers are aggregated once.
    total = counts.select(F.sum("customers")).scalar()
    # Tenths of a percent in whole numbers: rounding happens once, with ties to even.
    shares = counts.withColumn("total", total.cast("bigint"))
    shares = shares.select("*", F.expr("1000 * customers div total").alias("tenths"), F.expr("1000 * customers % total * 2").alias("rest"))
    up = (F.col("rest") > F.col("total")) | ((F.col("rest") == F.col("total")) & (F.col("tenths") % 2 == 1))
    return shares.select(
        "segment", "customers", ((F.col("tenths") + up.cast("bigint")) / 10).alias("percent")
    ).orderBy(F.desc("customers"), F.asc("segment"))


def segment_members(labelled: DataFrame, segments: list[str] | None = None) -> DataFrame:
    """Each named segment's customers with unscaled R, F and M."""
    named = labelled.filter(F.col("segment").isNotNull())
    if segments is not None:
        named = named.filter(F.col("segment").isin(*segments))
    return named.select("segment", "customer_id", "recency", "frequency", "monetary")


def segment_inertia(labelled: DataFrame, model: SegmentModel) -> DataFrame:
    """Sum of squared distances from each assigned customer to its stored centroid."""
    scored = labelled.filter(F.col("cluster").isNotNull()).select("cluster", *z_columns(model.scaler))
    d = assigned_distance([F.col(c) for c in Z_COLUMNS], F.col("cluster"), model.centroids)
    return scored.agg(F.sum(d).alias("inertia"), F.count(F.lit(1)).alias("customers"))


def _named(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col("segment").isNotNull()).select("customer_id", "segment")


def segment_monthly_revenue(lines: DataFrame, labelled: DataFrame) -> DataFrame:
    """Monthly revenue and buying customers per named segment.

    Lines are first reduced to one row per (customer, month), combined map-side, so
    the join with the customer table moves customer-months instead of raw lines and a
    heavy account is one row per month, not a hot join key.
    """
    per_customer = (
        lines.filter(F.col("invoice_date").isNotNull())
        .groupBy("customer_id", month_period(F.col("invoice_date")).alias("month"))
        .agg(F.sum("total_price").alias("revenue"))
    )
    joined = per_customer.join(_named(labelled), "customer_id")
    return joined.groupBy("month", "segment").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("customers"),
    )


def segment_top_products(lines: DataFrame, labelled: DataFrame, n: int = 10) -> DataFrame:
    """Per segment, the n descriptions with the most units; ties by description.

    Units are summed per (customer, description) before the join with the customer
    table. The rank filter becomes a WindowGroupLimit, so each task keeps only its
    local top n per segment before the window's shuffle.
    """
    per_customer = (
        lines.filter(F.col("description").isNotNull())
        .groupBy("customer_id", "description")
        .agg(F.sum("quantity").alias("quantity"))
    )
    joined = per_customer.join(_named(labelled), "customer_id")
    totals = joined.groupBy("segment", "description").agg(F.sum("quantity").alias("quantity"))
    w = Window.partitionBy("segment").orderBy(F.desc("quantity"), F.asc("description"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("segment", "rank", "description", "quantity")
    )


def segment_gender_mix(labelled: DataFrame, genders: DataFrame) -> DataFrame:
    """Customers per (segment, profile gender); gender null when unknown."""
    named = labelled.filter(F.col("segment").isNotNull()).select("customer_id", "segment")
    with_gender = named.join(genders, "customer_id", "left")
    return with_gender.groupBy("segment", "gender").agg(F.count(F.lit(1)).alias("customers"))
