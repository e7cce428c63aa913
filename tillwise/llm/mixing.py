"""Mixing sources to target weights by Poisson replication.

A source that should fill share w of the mix and fills share p of the corpus gets the mean
repetition rate w / p. Each document is then repeated a Poisson-distributed number of
times with that mean: a hash of its id gives a uniform number, and inverting the
distribution turns it into a count. Each document is decided alone, the same way in every
run, and the expected mix meets the targets exactly. Finally all copies are shuffled.

Shares are measured in bytes of text, the nearest thing to tokens that needs no tokenizer.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import text_of

# Without given weights, a source's weight is its size to this power: large sources still
# lead, but small ones are seen more often than they occur.
SIZE_POWER = 0.5
# The table of rates is broadcast while the names of its sources fit in this many bytes.
BROADCAST_BYTES = 8_000_000
# Counts further than this many standard deviations from the mean are never drawn.
REACH = 12
# Copies of one document that are made at once.
COPIES = 1024


def poisson_counts(rate: float, uniform: np.ndarray) -> np.ndarray:
    """Poisson-distributed counts with mean ``rate``, one for each uniform number in [0, 1).

    Only the probabilities near the mean are worked out, so memory grows with the square
    root of the rate.
    """
    if not rate > 0:
        return np.zeros(len(uniform), np.int64)
    spread = REACH * math.sqrt(rate)
    first = max(0, int(rate - spread))
    k = np.arange(first, int(rate + spread) + 2 * REACH)
    # Each probability is the one before it times rate / k.
    steps = np.concatenate([[first * math.log(rate) - rate - math.lgamma(first + 1)], math.log(rate) - np.log(k[1:])])
    below = np.cumsum(np.exp(np.cumsum(steps)))
    return first + np.searchsorted(below / below[-1], uniform, side="right")


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """``source, weight, rate`` per source; ``size`` is the mix's size relative to the corpus.

    Sources that ``weights`` leaves out get weight 0. A source without any text keeps the
    rate 0, as nothing of it could fill a share.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length(text_of()).cast("double")).alias("bytes"))
    if weights is None:
        weight = F.pow("bytes", F.lit(SIZE_POWER))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in (str(pair[0]), float(pair[1]))]
        weight = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)) if pairs else F.lit(0.0)
    weighed = sizes.withColumn("weight", F.when(F.col("bytes") > 0, weight).otherwise(0.0)).checkpoint()
    total = weighed.agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    rate = F.when(F.col("bytes") > 0, size * share * F.lit(total["bytes"] or 0.0) / F.col("bytes")).otherwise(0.0)
    return weighed.select("source", share.alias("weight"), rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 0) -> DataFrame:
    """Rows of ``docs`` repeated to the target weights, in a global random order.

    Adds ``copy`` (1, 2, ... within a document) and ``repetition_rate``; columns of these
    names are replaced. Null is a source of its own. Rows with equal id and text are
    repeated equally often. An empty table gives an empty mix.
    """

    @F.pandas_udf("bigint")
    def repetitions(rate: pd.Series, uniform: pd.Series) -> pd.Series:
        return uniform.groupby(rate).transform(lambda u: poisson_counts(u.name, u.to_numpy()))

    docs = docs.drop("copy", "repetition_rate")
    rates = source_rates(docs, weights, size).select("source", "rate").checkpoint()
    if (rates.agg(F.sum(F.octet_length("source") + 64)).first()[0] or 0) <= BROADCAST_BYTES:
        rates = F.broadcast(rates)
    # Within a struct, the documents' own columns cannot clash with the ones added here.
    whole = docs.select(F.struct("*").alias("doc"))
    key = F.xxhash64(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text"))
    rated = whole.join(rates, F.col("doc.source").eqNullSafe(F.col("source"))).filter("rate > 0").withColumn("key", key)
    uniform = F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))
    copies = rated.withColumn("copies", repetitions.asNondeterministic()("rate", uniform)).filter("copies > 0")
    # A document with very many copies is repeated in two steps, so no long list is ever built.
    last = F.col("copies") - 1
    heads = copies.withColumn("head", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(COPIES).cast("bigint"))))
    several = F.sequence(F.col("head"), F.least(last, F.col("head") + COPIES - 1))
    mixed = heads.select("doc", "key", "rate", F.explode(several).alias("copy"))
    # A random partition for each copy, and a random order within it.
    return (
        mixed.withColumn("place", F.xxhash64(F.lit(seed + 1), "key", "copy"))
        .repartition("place")
        .sortWithinPartitions(F.xxhash64(F.lit(seed + 2), "place"))
        .select("doc.*", (F.col("copy") + 1).alias("copy"), F.col("rate").alias("repetition_rate"))
    )
