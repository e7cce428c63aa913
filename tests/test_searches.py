"""Misspelt searches against a comparison of every text with every name. The searches are made up."""

import random
import re

from tillwise.operators import searches


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain(text: str) -> str:
    return re.sub(" +", " ", text).strip(" ").lower()


def misspelt(text: str, rng: random.Random, n: int) -> str:
    for _ in range(n):
        i, how = rng.randint(0, len(text)), rng.randint(0, 2)
        text = text[:i] + ("" if how == 0 else rng.choice("abcé 🙂,")) + text[i + (how != 1) :]
    return text


def test_finds_every_name_within_two_edits(spark):
    rng = random.Random(5)
    words = ["red", "RED", "mug", "CRÈME", "brûlée", "set of 3", "a", "jar,", "🙂", "tea  pot"]
    names = ["", "a", "ab", "b", "abc"] + [" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(40)]
    names += [" ".join(rng.choices(words, k=k)) for k in (12, 13, 14, 15, 16, 17, 18, 60)]
    # Names around the length from which texts are filed under their thirds.
    names += ["".join(rng.choices("abcdefgh ", k=k)).strip() for k in range(searches.LONG - 3, searches.LONG + 5)]
    typed = [misspelt(n, rng, rng.randint(0, 3)) for n in names for _ in range(3)] + ["", "  ", "no such thing", "Red  mug "]
    rows = [(i, t) for i, t in enumerate(typed)] + [(0, typed[0]), (900, None)]
    logged = spark.createDataFrame(rows, "search_id bigint, typed string")
    found = searches.correct_searches(logged, spark.createDataFrame([(n,) for n in names + [names[7], None]], "description string"))

    expected = set()
    for text in set(typed):
        near = {(n, e) for n in set(names) for e in [edits(plain(text), plain(n))] if e <= 2}
        expected |= {(text, typed.count(text), n, e) for n, e in near or {(None, None)}}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "search_id bigint, typed string")
    names = spark.createDataFrame([("RED MUG",)], "description string")
    assert searches.correct_searches(nothing, names).count() == 0
    some = spark.createDataFrame([(1, "red mug")], "search_id bigint, typed string")
    assert [tuple(r) for r in searches.correct_searches(some, names.limit(0)).collect()] == [("red mug", 1, None, None)]


def test_texts_are_filed_as_hashes_in_many_tasks(spark):
    names = spark.createDataFrame([("red mug",), ("tea tin",)], "name string").distinct()
    filed = searches.filed(names, "name", False)
    assert dict(filed.dtypes) == {"name_id": "bigint", "key": "bigint"}
    assert filed.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Two names are few, but each has many keys, which must not be broadcast.
    found = searches.similar_names(names.withColumnRenamed("name", "typed"), names)
    assert "SortMergeJoin [key" in found._jdf.queryExecution().executedPlan().toString()
