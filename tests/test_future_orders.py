"""The purchase model on customers who follow it, made up for the test."""

import datetime as dt
import math

import numpy as np
import pytest

from tillwise.operators.future_orders import (
    chance_active, expected_orders, expected_purchases, fit_model, log_gamma, log_likelihood, order_histories,
)

TRUE = {"r": 0.8, "alpha": 25.0, "a": 0.7, "b": 2.5}
SCHEMA = "order_id bigint, customer_id string, ordered_at timestamp_ntz"


def made_orders(customers: int, days: int, seed: int) -> list[tuple[int, int]]:
    """(customer, day) of all orders. Customers join during the first half."""
    rng, orders = np.random.default_rng(seed), []
    for c in range(customers):
        rate, leaves = rng.gamma(TRUE["r"], 1 / TRUE["alpha"]), rng.beta(TRUE["a"], TRUE["b"])
        day = rng.uniform(0, days / 2)
        while day < days:
            orders.append((c, int(day)))
            if len(orders) > 1 and orders[-2][0] == c and rng.random() < leaves:
                break
            day += rng.exponential(1 / max(rate, 1e-9))
    return orders


def table(spark, orders: list[tuple[int, int]]):
    start = dt.datetime(2031, 1, 6, 10)
    return spark.createDataFrame([(i, str(c), start + dt.timedelta(days=d)) for i, (c, d) in enumerate(orders)], SCHEMA)


def test_recovers_parameters_and_beats_the_past_rate(spark):
    orders = made_orders(6000, 600, 1)
    past = [o for o in orders if o[1] < 510]
    rows = expected_purchases(table(spark, past)).collect()
    found = {p: rows[0][p] for p in TRUE}
    assert found["r"] == pytest.approx(TRUE["r"], rel=0.15) and found["alpha"] == pytest.approx(TRUE["alpha"], rel=0.2)
    assert found["a"] / (found["a"] + found["b"]) == pytest.approx(0.7 / 3.2, rel=0.2)

    # No point near the fitted one, or the true one, is likelier.
    history = [np.array([r[c] for r in rows], float) for c in ("repeats", "last_day", "age")]
    fitted = np.log([found[p] for p in TRUE])
    best = log_likelihood(fitted, *history).sum()
    rng = np.random.default_rng(2)
    others = [fitted + rng.normal(0, s, 4) for s in (0.003, 0.03, 0.3) for _ in range(100)] + [np.log(list(TRUE.values()))]
    assert max(log_likelihood(p, *history).sum() for p in others) < best + 0.01

    later = {}
    for c, d in set(orders):
        later[str(c)] = later.get(str(c), 0) + (510 <= d < 600)
    model_error = sum(abs(r["expected"] - later[r["customer_id"]]) for r in rows)
    rate_error = sum(abs(90 * r["repeats"] / max(1, r["age"]) - later[r["customer_id"]]) for r in rows)
    assert model_error < 0.9 * rate_error
    assert sum(r["expected"] for r in rows) == pytest.approx(sum(later[r["customer_id"]] for r in rows), rel=0.15)


@pytest.mark.parametrize("a,b", [(0.7, 2.5), (1.0, 2.0), (3.0, 0.4), (0.3, 0.7)])
def test_expected_orders_equal_an_integral(a, b):
    """Given a rate and a chance of leaving, orders to come have a simple mean; it is averaged over both."""
    model = {"r": 0.9, "alpha": 12.0, "a": a, "b": b}
    for x, last, age in ((0, 0, 40), (3, 70, 90), (120, 300, 301), (2, 5, 400)):
        # Midpoints of equal steps in a variable that spreads both ends of (0, 1).
        u = (np.arange(400_000) + 0.5) / 400_000
        p = u**6 / (u**6 + (1 - u) ** 6)
        weight = p**a * (1 - p) ** (b + x) * 6 / (u * (1 - u))
        mean = -np.expm1(-(0.9 + x) * np.log1p(p * 90 / (12 + age))) / p
        history = [np.array([float(v)]) for v in (x, last, age)]
        expected = chance_active(model, *history)[0] * (weight * mean).sum() / weight.sum()
        assert expected_orders(model, *history, 90)[0] == pytest.approx(expected, rel=1e-5)


def test_log_gamma():
    values = np.array([1e-6, 0.01, 0.5, 1.0, 2.0, 7.3, 150.0, 1e6])
    assert log_gamma(values) == pytest.approx([math.lgamma(v) for v in values], rel=1e-11, abs=1e-11)


def test_histories_count_days_and_ignore_repeats(spark):
    days = table(spark, [(1, 3), (1, 3), (1, 10), (2, 4), (3, 30)])
    unnamed = spark.createDataFrame([(9, None, dt.datetime(2031, 1, 6) + dt.timedelta(days=40)), (10, "1", None)], SCHEMA)
    found = order_histories(days.unionByName(days).unionByName(unnamed)).collect()
    assert sorted(tuple(r) for r in found) == [("1", 1, 7, 37), ("2", 0, 0, 36), ("3", 0, 0, 10)]


def test_few_customers_and_none(spark):
    single = table(spark, [(1, 3), (2, 5)])
    assert all(0 <= r["expected"] < 1 and r["p_active"] == 1 for r in expected_purchases(single).collect())
    assert set(fit_model(order_histories(single))) == set(TRUE)
    assert expected_purchases(single.limit(0)).count() == 0
