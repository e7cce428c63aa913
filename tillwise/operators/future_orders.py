"""Forecasts who still orders and how often, from each customer's first, last and number of orders.

The model (BG/NBD) lets every customer order at a steady rate of their own until they stop
for good, which can happen after any repeat order. Rates follow a gamma law and the chances
of stopping a beta law, so four numbers describe all customers. They are fitted by Newton's
method: the likelihood is a sum over customers, so each step is one distributed sum, taken
at the current numbers and at close ones around them, which gives its slope and curvature.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Task functions of this module travel with the job (pickled by value), so Python
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARAMETERS = ["r", "alpha", "a", "b"]
MOST_STEPS = 60
# The fit ends when a step promises less than this much log-likelihood.
ENOUGH = 1e-3
# Distance of the close points, and limits, all in logarithms of the parameters.
NEAR = 1e-3
LIMIT = 14.0
LONGEST_STEP = 1.5


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function of positive numbers, by Stirling's series from x + 8 on."""
    shifted = x + 8
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5) - 1 / (1680 * shifted**7)
    steps = sum(np.log(x + i) for i in range(8))
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + series - steps


def log_likelihood(point: np.ndarray, repeats: np.ndarray, last_day: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Log-likelihood of each customer's orders; ``point`` holds the logarithms of the parameters."""
    r, alpha, a, b = np.exp(point)
    orders = log_gamma(r + repeats) - log_gamma(np.array(r)) + r * np.log(alpha)
    stays = log_gamma(np.array(a + b)) + log_gamma(b + repeats) - log_gamma(np.array(b)) - log_gamma(a + b + repeats)
    active = -(r + repeats) * np.log(alpha + age)
    gone = np.log(a) - np.log(b + np.maximum(repeats, 1) - 1) - (r + repeats) * np.log(alpha + last_day)
    return orders + stays + np.where(repeats > 0, np.logaddexp(active, gone), active)


def order_histories(orders: DataFrame) -> DataFrame:
    """``customer_id, repeats, last_day, age`` for every customer: order days after the first, and days
    from the first one to the last and to the table's latest day. Orders without a customer
    only count for the latest day, and undated ones not at all."""
    day = F.to_date("ordered_at")
    latest = F.lit(orders.agg(F.max(day)).first()[0]).cast("date")
    days = orders.filter("customer_id is not null and ordered_at is not null").select("customer_id", day.alias("day")).distinct()
    return days.groupBy("customer_id").agg(
        (F.count("*") - 1).alias("repeats"),
        F.date_diff(F.max("day"), F.min("day")).cast("bigint").alias("last_day"),
        F.date_diff(latest, F.min("day")).cast("bigint").alias("age"),
    )


def fit_model(histories: DataFrame) -> dict[str, float]:
    """The parameters under which ``histories`` are likeliest."""
    # Customers with equal histories are one row. Dealt by number, since a row costs much more than its bytes suggest.
    tasks = int(histories.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = histories.groupBy("repeats", "last_day", "age").agg(F.count("*").alias("n")).repartition(tasks).checkpoint()

    def sums(points: np.ndarray) -> np.ndarray:
        def add_up(batches):
            total = np.zeros(len(points))
            for pdf in batches:
                history = [pdf[c].to_numpy(float) for c in ("repeats", "last_day", "age")]
                total += [pdf["n"] @ log_likelihood(point, *history) for point in points]
            yield pd.DataFrame({"point": range(len(points)), "total": total})

        rows = grouped.mapInPandas(add_up, "point int, total double").groupBy("point").agg(F.sum("total")).collect()
        return np.array([total for _, total in sorted(rows)])

    moves = np.eye(4) * NEAR
    pairs = list(itertools.combinations(range(4), 2))
    around = [np.zeros(4), *moves, *-moves, *[moves[i] + moves[j] for i, j in pairs], *[-moves[i] - moves[j] for i, j in pairs]]

    point, best, damping, step = np.log([1.0, 30.0, 1.0, 3.0]), None, 1e-3, np.zeros(4)
    slope, curve = np.zeros(4), np.eye(4)
    for _ in range(MOST_STEPS):
        values = sums(np.array([point + step + a for a in around]))
        if best is None or values[0] > best:
            point, best, damping = point + step, values[0], damping / 5
            plus, minus = values[1:5], values[5:9]
            slope = (plus - minus) / (2 * NEAR)
            curve = np.diag((plus + minus - 2 * best) / NEAR**2)
            for k, (i, j) in enumerate(pairs):
                both = values[9 + k] + values[15 + k] - plus[i] - minus[i] - plus[j] - minus[j] + 2 * best
                curve[i, j] = curve[j, i] = both / (2 * NEAR**2)
        else:
            damping *= 10
        # Uphill in every direction, and shorter where the last step went too far.
        sizes, axes = np.linalg.eigh(curve)
        sizes = np.abs(sizes) + damping * max(1e-9, np.abs(sizes).max())
        step = axes @ ((axes.T @ slope) / sizes)
        step *= min(1.0, LONGEST_STEP / max(1e-12, np.abs(step).max()))
        step = np.clip(point + step, -LIMIT, LIMIT) - point
        if slope @ step < ENOUGH:
            break
    return dict(zip(PARAMETERS, np.exp(point).tolist()))


def chance_active(model: dict[str, float], repeats: np.ndarray, last_day: np.ndarray, age: np.ndarray) -> np.ndarray:
    """The probability that a customer has not stopped."""
    r, alpha, a, b = (model[p] for p in PARAMETERS)
    later = (r + repeats) * np.log((alpha + age) / (alpha + last_day))
    gone = a / (b + np.maximum(repeats, 1) - 1) * np.exp(np.minimum(later, 700))
    return np.where(repeats > 0, 1 / (1 + gone), 1.0)


def expected_orders(model: dict[str, float], repeats: np.ndarray, last_day: np.ndarray, age: np.ndarray, days: int) -> np.ndarray:
    """Order days to expect in the next ``days`` days."""
    r, alpha, a, b = (model[p] for p in PARAMETERS)
    # The closed form divides by a - 1 and by a + b - 1; its limits there are smooth.
    a += 1e-7 * (abs(a - 1) < 1e-7) + 1e-7 * (abs(a + b - 1) < 1e-7)
    z, c = days / (alpha + age + days), a + b + repeats - 1
    term, total, k = np.ones(len(z)), np.ones(len(z)), 0
    while np.abs(term).max(initial=0) > 1e-15 * max(1.0, np.abs(total).max(initial=0)) and k < 100_000:
        term = term * (a + b - 1 - r + k) * (a - 1 + k) / ((c + k) * (k + 1)) * z
        total, k = total + term, k + 1
    return chance_active(model, repeats, last_day, age) * c / (a - 1) * (1 - (1 - z) ** (a - 1) * total)


def expected_purchases(orders: DataFrame, days: int = 90) -> DataFrame:
    """Each customer's history, the fitted parameters, the chance that they still order, and the
    order days to expect within ``days`` days of the table's latest day.

    ``orders`` has ``customer_id`` and ``ordered_at``. Several orders on a day count once.
    """
    histories = order_histories(orders).checkpoint()
    if histories.isEmpty():
        model = dict.fromkeys(PARAMETERS, 1.0)
    else:
        model = fit_model(histories)

    @F.pandas_udf("p_active double, expected double")
    def forecast(repeats: pd.Series, last_day: pd.Series, age: pd.Series) -> pd.DataFrame:
        history = [c.to_numpy(float) for c in (repeats, last_day, age)]
        return pd.DataFrame({"p_active": chance_active(model, *history), "expected": expected_orders(model, *history, days)})

    named = histories.withColumns({p: F.lit(v) for p, v in model.items()})
    return named.withColumn("f", forecast("repeats", "last_day", "age")).select(*named.columns, "f.p_active", "f.expected")
