"""Matches returned goods to the sales they undo, first sold first returned.

Returns always take the earliest units that are still sold, so what a customer has returned
of a product is the first part of all units sold to them. Two running totals give it: the
units sold before each sale, and the units taken in the end. Both are summed by day first
and then within days, so a customer and product with very many lines spread over their days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.money import line_total
from tillwise.operators.cleaning import is_cancellation

PRODUCT = ["customer_id", "stock_code"]


def returned_lines(typed: DataFrame) -> DataFrame:
    """Lines that give goods back: a customer's cancellation lines with a negative quantity."""
    return typed.filter(is_cancellation() & F.col("customer_id").isNotNull() & (F.col("quantity") < 0))


def taken_units(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """``customer_id, stock_code, day, sold_before, taken`` for every day of products with returns.

    ``taken`` counts the units returned in the end, and ``sold_before`` those sold on earlier
    days. A return takes no more than what was sold up to its time and not yet taken. So the
    units taken are all returned ones, less the largest shortfall of sold units at any time.
    """
    given = returns.filter("invoice_date is not null").select(*PRODUCT, "invoice_date", F.lit(0).alias("sold"), (-F.col("quantity")).alias("back"))
    bought = sales.filter("invoice_date is not null").join(given.select(PRODUCT).distinct(), PRODUCT, "left_semi")
    both = given.unionByName(bought.select(*PRODUCT, "invoice_date", F.col("quantity").alias("sold"), F.lit(0).alias("back")))
    day = F.to_date("invoice_date").alias("day")
    moments = both.groupBy(*PRODUCT, day, "invoice_date").agg(F.sum("sold").alias("sold"), F.sum("back").alias("back"))
    kept = F.sum(F.col("sold") - F.col("back")).over(Window.partitionBy(*PRODUCT, "day").orderBy("invoice_date"))
    days = moments.withColumn("kept", kept).groupBy(*PRODUCT, "day")
    days = days.agg(F.sum("sold").alias("sold"), F.sum("back").alias("back"), F.min("kept").alias("least"))

    earlier = Window.partitionBy(*PRODUCT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = {c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("sold", "back")}
    days = days.withColumns({"sold_before": before["sold"], "least": before["sold"] - before["back"] + F.col("least")})
    whole = Window.partitionBy(*PRODUCT)
    taken = F.sum("back").over(whole) + F.least(F.lit(0), F.min("least").over(whole))
    return days.select(*PRODUCT, "day", "sold_before", taken.alias("taken")).filter("taken > 0")


def net_sales(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Units sold, units later returned and what remains of the revenue, for every sale.

    ``sales`` are cleaned lines, ``returns`` those of ``returned_lines``. A sale is all lines of
    a customer, product, invoice, time and price. Each return takes its units from the
    earliest sales of the same customer and product that were made by then; sales of the same
    time go by invoice and price, nulls first. Returns beyond what was sold are ignored.
    Undated lines, and lines without a stock code, match nothing.
    """
    sale = [*PRODUCT, "invoice_no", "invoice_date", "unit_price"]
    # One shuffle by product and day serves the sums, the join and the running total.
    spread = sales.withColumn("day", F.to_date("invoice_date")).repartition(*PRODUCT, "day")
    sold = spread.groupBy(*sale, "day").agg(F.sum("quantity").alias("sold"))
    order = Window.partitionBy(*PRODUCT, "day").orderBy("invoice_date", "invoice_no", "unit_price")
    matched = sold.join(taken_units(sales, returns), [*PRODUCT, "day"], "left")
    matched = matched.fillna(0, ["taken", "sold_before"])
    before = F.col("sold_before") + F.sum("sold").over(order) - F.col("sold")
    returned = F.greatest(F.lit(0), F.least("sold", F.col("taken") - before)).cast("bigint")
    revenue = line_total(F.col("sold") - F.col("returned"), F.col("unit_price")).alias("net_revenue")
    return matched.withColumn("returned", returned).select(*sale, "sold", "returned", revenue)
