"""Forecasts next week's demand for each product by exponential smoothing.

Sales are summed by product and week before they meet, so even a best-seller is one short
array of weeks. All smoothing factors are tried on it within one expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHAS = [i / 10 for i in range(1, 10)]
# Sums of squares this close to the smallest one, relative to it, count as equal.
TIE = 1e-9


def _smooth(units: Column, alpha: Column) -> Column:
    """The last level, and the squared errors of forecasting each week by the level before it."""
    start = F.struct(units[0].alias("level"), F.lit(0.0).alias("error"))

    def step(state: Column, sold: Column) -> Column:
        miss = sold - state["level"]
        return F.struct((alpha * sold + (1 - alpha) * state["level"]).alias("level"), (state["error"] + miss * miss).alias("error"))

    return F.aggregate(F.slice(units, F.lit(2), F.size(units)), start, step)


def demand_forecast(lines: DataFrame) -> DataFrame:
    """``stock_code, week, weeks, alpha, forecast``: the units expected in the week of the latest line.

    ``lines`` are cleaned lines. A product's history runs from the week of its first sale to
    the week before the forecast one, with 0 for weeks without sales. The smoothing factor is
    the one that would have forecast the history best; of equally good ones, the smallest.
    Weeks start on Monday. Undated lines, lines without a stock code and products first sold
    in the forecast week are left out.
    """
    dated = lines.filter("invoice_date is not null and stock_code is not null")
    weekly = dated.select("stock_code", "quantity", F.trunc(F.to_date("invoice_date"), "week").alias("monday"))
    latest = F.lit(weekly.agg(F.max("monday")).first()[0]).cast("date")
    sums = weekly.filter(F.col("monday") < latest).groupBy("stock_code", "monday").agg(F.sum("quantity").cast("double").alias("units"))

    ago = F.floor(F.date_diff(latest, F.col("monday")) / 7).cast("int")
    sold = sums.groupBy("stock_code").agg(F.max(ago).alias("weeks"), F.map_from_entries(F.collect_list(F.struct(ago, "units"))).alias("sold"))
    history = F.transform(F.sequence("weeks", F.lit(1), F.lit(-1)), lambda i: F.coalesce(F.try_element_at("sold", i), F.lit(0.0)))
    tried = F.transform(
        F.array(*map(F.lit, ALPHAS)), lambda a: F.struct(a.alias("alpha"), _smooth(F.col("history"), a).alias("fit"))
    )
    fits = sold.select("stock_code", "weeks", history.alias("history")).withColumn("tried", tried)
    least = F.array_min(F.col("tried.fit.error"))
    best = fits.withColumn("least", least).withColumn(
        "best", F.filter("tried", lambda t: t["fit"]["error"] <= F.col("least") + TIE * (1 + F.col("least")))[0]
    )
    return best.select(
        "stock_code",
        latest.alias("week"),
        F.col("weeks").cast("bigint").alias("weeks"),
        F.col("best.alpha").alias("alpha"),
        F.col("best.fit.level").alias("forecast"),
    )
