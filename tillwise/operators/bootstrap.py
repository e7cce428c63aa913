"""Bootstrap intervals for differences of means, over any number of values.

A resample draws as many values as a group has, with replacement. The group is dealt into
blocks that fit a task. How many draws of each resample fall into which block follows a
multinomial law, which every task derives alike from the group's block sizes. So the blocks
draw their shares on their own, and the sums are those of a resample of the whole group.
The draws don't depend on how Spark deals the rows, and a repeated task repeats them.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Task functions of this module travel with the job (pickled by value), so Python
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESAMPLES = 4000
# Smaller groups get no interval.
SMALLEST_GROUP = 10
# Values in a block, on average.
BLOCK = 50_000


def _resampled_sums(resamples: int):
    """The part that one block of values has in each resample's sum."""

    def draw(values: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        name, block, sizes = blocks.iloc[0]
        seed, sizes = zlib.crc32(name.encode()), np.asarray(sizes)
        shares = np.random.default_rng(seed).multinomial(sizes.sum(), sizes / sizes.sum(), resamples)[:, block]
        held = values.sort_values(["key", "value"])["value"].to_numpy()
        rng = np.random.default_rng([seed, block + 1])
        sums = [held[rng.integers(0, len(held), n)].sum() for n in shares]
        return pd.DataFrame({"name": name, "resample": range(resamples), "total": sums})

    return draw


def mean_differences(values: DataFrame, level: float = 0.95, resamples: int = RESAMPLES) -> DataFrame:
    """``a, b, n_a, n_b, difference, low, high`` for each pair of groups, a before b in binary order.

    ``values`` has ``name`` (the group), ``key`` (a bigint that differs between rows) and ``value``.
    ``low`` and ``high`` hold the middle ``level`` of the resampled differences; they are null
    when either group has fewer than ten rows. Rows with a null name or value are left out.
    """
    usable = values.select("name", "key", F.col("value").cast("double").alias("value")).dropna(subset=["name", "value"]).checkpoint()
    groups = usable.groupBy("name").agg(F.count("*").alias("n"), F.avg("value").alias("mean")).checkpoint()
    counts = groups.select("name", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    dealt = usable.join(counts, "name").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")).drop("blocks")
    sizes = dealt.groupBy("name", "block").agg(F.count("*").alias("size")).groupBy("name")
    sizes = sizes.agg(F.sort_array(F.collect_list(F.struct("block", "size"))).alias("s"))
    # Blocks are numbered anew, as a small group may leave one empty.
    blocks = sizes.select("name", F.posexplode("s").alias("at", "b"), F.col("s.size").alias("sizes")).checkpoint()
    numbered = dealt.join(blocks.select("name", "at", F.col("b.block").alias("block")), ["name", "block"])
    own_sizes = blocks.select(F.col("name").alias("owner"), F.col("at").alias("place"), "sizes").groupBy("owner", "place")
    both = numbered.groupBy("name", "at").cogroup(own_sizes)
    drawn = both.applyInPandas(_resampled_sums(resamples), "name string, resample int, total double")
    means = drawn.groupBy("name", "resample").agg(F.sum("total").alias("total")).join(groups, "name")
    means = means.select("name", "resample", (F.col("total") / F.col("n")).alias("drawn"))

    a, b = (groups.select(*[F.col(c).alias(f"{c}_{side}") for c in groups.columns]) for side in "ab")
    one, other = (means.select(F.col("name").alias(f"name_{side}"), "resample", F.col("drawn").alias(f"drawn_{side}")) for side in "ab")
    pairs = a.join(b, F.col("name_a") < F.col("name_b")).join(one, "name_a").join(other, ["name_b", "resample"])
    tails = F.percentile(F.col("drawn_a") - F.col("drawn_b"), F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2)))
    found = pairs.groupBy("name_a", "name_b", "n_a", "n_b", (F.col("mean_a") - F.col("mean_b")).alias("difference")).agg(tails.alias("tails"))
    large = F.least("n_a", "n_b") >= SMALLEST_GROUP
    bounds = [F.when(large, F.col("tails")[i]).alias(side) for i, side in enumerate(("low", "high"))]
    return found.select(F.col("name_a").alias("a"), F.col("name_b").alias("b"), "n_a", "n_b", "difference", *bounds)
