"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space. bytes.split() and bytes.strip() cut at exactly these characters.
SPACES = " \t\n\x0b\f\r"


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A corpus table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text"):
    """The text column with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def worker_cache(key: tuple, make: Callable[[], Any]) -> Any:
    """An object that one Python worker builds once and keeps for its later tasks.

    Task functions are pickled by value, so module globals would start afresh with each
    task; the interpreter's ``sys`` module does not.
    """
    kept = sys.__dict__.setdefault("_tillwise_llm_cache", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]
