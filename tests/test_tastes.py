"""Recommendations from wish lists of customers whose tastes are made up for the test."""

import datetime as dt
import random

from tillwise.operators.tastes import numbered, recommend_by_taste

SCHEMA = "customer_id string, stock_code string, added_at timestamp_ntz"


def wish_lists(customers: int, seed: int) -> dict[str, list[str]]:
    """Each customer likes two of twelve groups of twenty products, and at times has a product of no group."""
    rng = random.Random(seed)
    lists = {}
    for c in range(customers):
        liked = rng.sample(range(12), 2)
        own = {f"{rng.choice(liked)}-{rng.randrange(20)}" for _ in range(rng.randint(3, 14))}
        lists[str(c)] = sorted(own | {f"all-{min(rng.randrange(40), rng.randrange(40))}"}, key=lambda _: rng.random())
    return lists


def test_small_catalogue_and_no_lists(spark):
    few = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "1"), ("c", "3"), ("d", None)], "customer_id string, stock_code string")
    found = {(r["customer_id"], r["stock_code"]) for r in recommend_by_taste(few).collect()}
    assert found == {("a", "3"), ("b", "2"), ("b", "3"), ("c", "1"), ("c", "2")}
    assert recommend_by_taste(few.limit(0)).count() == 0


def test_numbers_are_dense(spark):
    names = spark.range(1000).repartition(7).selectExpr("cast(id % 300 as string) as name")
    rows = numbered(names, "number").collect()
    assert sorted(r["number"] for r in rows) == list(range(300)) and len({r["name"] for r in rows}) == 300
