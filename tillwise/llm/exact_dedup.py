"""Exact deduplication in two passes with a Bloom filter of repeated hashes.

The first pass counts text hashes in a Bloom filter whose slots tell "never", "once" and
"more than once" apart. Tasks report only the slots they touched; the merged filter keeps
one bit per slot, set where several rows met. The second pass tests every row. A hash with
an unset slot occurs once, so its row passes straight through. Only the possibly repeated
rows are shuffled and compared by their full hash, so false positives cost a little time
and never change the result.

The filter has about 16 slots per row and at most ``MAX_SLOTS`` (32 MB of bits), which
bounds the broadcast. On larger corpora more unique rows join the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import text_of

SLOTS_PER_ROW = 16
MAX_SLOTS = 1 << 28
MIN_SLOTS = 1 << 16
PROBES = 3
# Slots are merged in slices of this many bits.
SLICE_BITS = 16


def text_sha256() -> Column:
    """Hash of the text with every run of ASCII white space replaced by one space."""
    return F.sha2(F.regexp_replace(text_of(), r"[\x20\x09-\x0D]+", " "), 256)


def _slots(keys: np.ndarray, slots: int) -> np.ndarray:
    """The filter slots of each 64-bit key: one row per probe (double hashing)."""
    h = keys.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) & np.uint64(slots - 1) for i in range(PROBES)]).astype(np.int64)


def repeated_slots(keys: DataFrame, slots: int) -> bytes:
    """Bits of the slots that several rows of ``keys`` (one bigint column ``key``) share."""
    width = 1 << SLICE_BITS

    def touched(batches):
        for pdf in batches:
            at, n = np.unique(_slots(pdf["key"].to_numpy(), slots), return_counts=True)
            # Each entry is the offset in its slice, doubled, plus one where rows already met.
            entry = ((at & (width - 1)) * 2 + (n > 1)).astype("<u4")
            part = at >> SLICE_BITS
            cuts = np.flatnonzero(np.diff(part)) + 1
            starts = np.concatenate([[0], cuts]) if len(part) else []
            yield pd.DataFrame(
                {"slice": [int(part[int(s)]) for s in starts], "hits": [e.tobytes() for e in np.split(entry, cuts)][: len(starts)]}
            )

    def merge(batches):
        counts: dict[int, np.ndarray] = {}
        for pdf in batches:
            for part, hits in zip(pdf["slice"], pdf["hits"]):
                entry = np.frombuffer(hits, "<u4")
                seen = counts.setdefault(part, np.zeros(width, np.uint8))
                seen[entry >> 1] = np.minimum(seen[entry >> 1] + 1 + (entry & 1), 2)
        rows = [(p, np.packbits(c > 1).tobytes()) for p, c in counts.items() if (c > 1).any()]
        yield pd.DataFrame(rows, columns=["slice", "bits"])

    hits = keys.mapInPandas(touched, "slice bigint, hits binary")
    merged = hits.repartition("slice").mapInPandas(merge, "slice bigint, bits binary")
    bits = bytearray(slots // 8)
    for row in merged.toLocalIterator():
        bits[row["slice"] * width // 8 : (row["slice"] + 1) * width // 8] = row["bits"]
    return bytes(bits)


def maybe_repeated(keys: DataFrame, rows: int, max_slots: int = MAX_SLOTS):
    """A function from key column to boolean column: false only for keys that occur once."""
    slots = MIN_SLOTS
    while slots < min(rows * SLOTS_PER_ROW, max_slots):
        slots *= 2
    shared = keys.sparkSession.sparkContext.broadcast(repeated_slots(keys, slots))

    @F.pandas_udf("boolean")
    def test(key: pd.Series) -> pd.Series:
        bits = np.frombuffer(shared.value, np.uint8)
        at = _slots(key.to_numpy(), slots)
        return pd.Series(((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0))

    return test.asNondeterministic()


def find_copies(docs: DataFrame, max_slots: int = MAX_SLOTS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Rows are copies when their texts are equal after runs of white space are replaced by
    one space; null counts as empty, so empty texts are copies of each other. The row with
    the smallest ``doc_id`` stays (null ids come last). Of rows that repeat an id and its
    text, exactly one stays.
    """
    hashed = docs.select(
        "doc_id", text_sha256().alias("text_sha256"), F.monotonically_increasing_id().alias("row")
    ).checkpoint()
    key = F.xxhash64("text_sha256")
    test = maybe_repeated(hashed.select(key.alias("key")), hashed.count(), max_slots)
    tested = hashed.withColumn("maybe", test(key))

    single = tested.filter(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    several = tested.filter("maybe").drop("maybe")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")
    # Written first, so the join has a shuffle of its own, which Spark can split for a text with very many copies.
    groups = several.groupBy("text_sha256").agg(F.count("*").alias("group_size"), first).checkpoint()
    compared = several.join(groups, "text_sha256").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
    return single.unionByName(compared)


def drop_copies(docs: DataFrame, max_slots: int = MAX_SLOTS) -> DataFrame:
    """The rows of ``docs`` without later copies; all columns stay as they are.

    Rows whose text occurs once are not shuffled. Groups of copies are reduced to their
    first row in the map tasks, so a text that fills a third of the table is no hot key.
    """
    key = F.xxhash64(text_sha256())
    test = maybe_repeated(docs.select(key.alias("key")), docs.count(), max_slots)
    tested = docs.select(F.struct("*").alias("doc"), text_sha256().alias("sha")).withColumn("maybe", test(F.xxhash64("sha")))
    order = F.struct(F.col("doc.doc_id").isNull().alias("last"), F.col("doc.doc_id"), F.col("doc.text"))
    several = tested.filter("maybe").groupBy("sha").agg(F.min_by("doc", order).alias("doc")).select("doc.*")
    return tested.filter(~F.col("maybe")).select("doc.*").unionByName(several)
