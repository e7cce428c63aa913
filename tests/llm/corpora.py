"""Small corpora for the tests. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "doc string, steps string, place int, sha string, maybe boolean, node bigint, copies int, `low` int"
)


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstuéü", k=rng.randint(2, 9))) for _ in range(n))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows (doc_id, text[, source]) with more columns, whose names the operators use inside."""
    filled = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", 0, "x", "y", 1, "z", True, 5, 6, 7) for r in rows]
    return spark.createDataFrame(filled, SCHEMA)


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, repeated rows, special strings, and a very long text."""
    return [
        (1, None), (2, ""), (3, " \t\n "), (4, "a"), (5, words(80, 1)), (5, words(80, 1)), (6, words(80, 1) + "\n"),
        (7, "Ünïcode – 漢字 🙂 \u2003 end <|endoftext|> x\u00a0y\x85z"), (8, "\n\n" + words(60, 2) + "  \n \n two"),
        (9, words(40_000, 3)), (None, words(70, 4)), (None, None), (10, "same same " * 60), (11, "x" * 50_000),
        (12, words(60, 5), None), (13, " " * 3000 + "a"), (14, "don't DON'T we'll 123 45.6 ' s"),
    ]
