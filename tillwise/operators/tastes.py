"""Recommendations from customers' tastes, learned from all wish lists at once.

The customer × product matrix of the lists is factorised by alternating least squares, which
keeps a few numbers for each customer and product. A product on no similar product's list
can so still fit a customer. Spark's ALS numbers its customers and products with integers;
they are numbered here without gathering any names in one place.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK = 16
# Weight of a listed product over one that is missing.
CONFIDENCE = 3.0
REGULARISATION = 0.05
ITERATIONS = 10


def numbered(values: DataFrame, name: str) -> DataFrame:
    """Distinct rows with dense numbers from 0 in the column ``name``."""
    placed = values.distinct().withColumn("place", F.monotonically_increasing_id()).checkpoint()
    # The place holds the partition and the row within it; the partitions' sizes close the gaps.
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("start"))
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("part", part).join(starts, "part").select(*values.columns, (F.col("start") + within).cast("int").alias(name))


def recommend_by_taste(lists: DataFrame, n: int = 5) -> DataFrame:
    """``customer_id, rank, stock_code, score``: the n products that fit a customer's list best, without those on it.

    ``lists`` has ``customer_id`` and ``stock_code``. Repeated rows count once; rows with a null
    are left out. Every customer gets n products unless their list lacks fewer. ``score`` is
    the strength that the factorisation expects, near 1 for products like those on the list.
    """
    entries = lists.select("customer_id", "stock_code").dropna().distinct().checkpoint()
    if entries.isEmpty():
        return entries.select("customer_id", F.lit(0).alias("rank"), "stock_code", F.lit(0.0).alias("score"))
    customers = numbered(entries.select("customer_id"), "customer").checkpoint()
    products = numbered(entries.select("stock_code"), "product").checkpoint()
    rated = entries.join(customers, "customer_id").join(products, "stock_code").select("customer", "product", F.lit(1.0).alias("listed"))
    rated = rated.checkpoint()
    als = ALS(
        rank=RANK, maxIter=ITERATIONS, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, seed=42,
        userCol="customer", itemCol="product", ratingCol="listed", checkpointInterval=4,
    )
    model = als.fit(rated)

    # A customer with m listed products needs the best n + m. Customers with lists of about one
    # length are asked for together, so all picks are at most twice the entries, plus n each.
    lengths = rated.groupBy("customer").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("size")).checkpoint()
    picks = []
    for (size,) in sorted(lengths.select("size").distinct().collect()):
        picks.append(model.recommendForUserSubset(lengths.filter(F.col("size") == size), n + 2**size))
    found = picks[0]
    for more in picks[1:]:
        found = found.unionByName(more)
    fresh = found.select("customer", F.inline("recommendations")).join(rated, ["customer", "product"], "left_anti")
    order = Window.partitionBy("customer").orderBy(F.desc("rating"), "product")
    best = fresh.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    named = best.join(customers, "customer").join(products, "product")
    return named.select("customer_id", "rank", "stock_code", F.col("rating").cast("double").alias("score"))
