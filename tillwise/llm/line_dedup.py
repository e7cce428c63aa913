"""Reversible line deduplication: exact reference tables behind sharded cuckoo filters.

A line that occurs in several documents, such as a menu or a licence note, is kept only in
the newest of them. The index consists of two tables, both split into shards by line hash:

* ``references`` holds one row per line and document. It is the exact truth: counting a
  line's rows tells in how many documents it occurs.
* ``filters`` holds one cuckoo filter per shard with the lines that are repeated just now.
  Cuckoo filters can forget entries, so when documents are deleted and a line is no longer
  repeated, it leaves the filter and stays in the remaining documents from then on.

Cleaning documents asks the filters first; only lines that they know are looked up in the
references. Inserting or deleting documents recounts only the lines these documents hold.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import text_of

MIN_CHARS = 20
MIN_DOCS = 3
# Lines per shard that an index is planned for; filters grow when a shard gets more.
SHARD_LINES = 1_000_000
SLOTS = 4
KICKS = 500

REFERENCES = "line binary, doc_id bigint"
FILTERS = "shard int, buckets bigint, fingerprints binary"


def line_hash(line: str) -> bytes | None:
    """128-bit hash of a line's key, or None where the key is shorter than ``MIN_CHARS``.

    The key is the line without white space at its ends, A-Z in lower case.
    """
    key = line.encode("utf-8", "surrogatepass").strip().lower()
    if len(key) < MIN_CHARS or (len(key) < 4 * MIN_CHARS and len(key.decode("utf-8", "surrogatepass")) < MIN_CHARS):
        return None
    return hashlib.md5(key).digest()


def document_lines(docs: DataFrame) -> DataFrame:
    """``line, doc_id``: the distinct long lines of each document. Rows without an id have none."""

    @F.pandas_udf("array<binary>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([list({h for line in t.split("\n") if (h := line_hash(line))}) for t in texts], dtype=object)

    known = docs.filter("doc_id is not null")
    lines = known.select("doc_id", hashes.asNondeterministic()(text_of()).alias("lines"))
    return lines.select(F.explode("lines").alias("line"), "doc_id")


class CuckooFilter:
    """A set of 64-bit values with insertion and deletion, about two bytes per value.

    Each value leaves a 16-bit fingerprint in one of two buckets. False positives are rare
    (about 1 in 8,000), and false negatives don't occur.
    """

    def __init__(self, buckets: int, fingerprints: bytes | None = None):
        self.buckets = buckets
        self.table = np.zeros((buckets, SLOTS), np.uint16)
        if fingerprints:
            self.table = np.frombuffer(fingerprints, np.uint16).reshape(buckets, SLOTS).copy()

    def _places(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = np.asarray(values, np.uint64)
        mark = (values >> np.uint64(48)).astype(np.uint16)
        mark[mark == 0] = 1
        first = (values & np.uint64(self.buckets - 1)).astype(np.int64)
        return mark, first, self._other(first, mark)

    def _other(self, bucket, mark):
        return bucket ^ (np.int64(mark) * 0x5BD1E995 & (self.buckets - 1))

    def has(self, values: np.ndarray) -> np.ndarray:
        mark, a, b = self._places(values)
        return (self.table[a] == mark[:, None]).any(axis=1) | (self.table[b] == mark[:, None]).any(axis=1)

    def add(self, values: np.ndarray) -> bool:
        """Insert the values; False if the filter is too full and must be rebuilt larger."""
        rng = np.random.default_rng(5)
        for mark, a, b in zip(*self._places(values)):
            bucket = a
            for _ in range(KICKS):
                if not self.table[bucket].all() or not self.table[b].all():
                    bucket = bucket if not self.table[bucket].all() else b
                    self.table[bucket, int(np.flatnonzero(self.table[bucket] == 0)[0])] = mark
                    break
                slot = int(rng.integers(SLOTS))
                mark, self.table[bucket, slot] = self.table[bucket, slot], mark
                bucket = b = self._other(bucket, mark)
            else:
                return False
        return True

    def remove(self, values: np.ndarray) -> None:
        """Delete values that were inserted before."""
        for mark, a, b in zip(*self._places(values)):
            bucket = a if (self.table[a] == mark).any() else b
            at = np.flatnonzero(self.table[bucket] == mark)
            if len(at):
                self.table[bucket, int(at[0])] = 0


def _values(lines: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(lines), np.uint64)[1::2] if len(lines) else np.zeros(0, np.uint64)


@dataclass
class LineIndex:
    """State of the deduplication: two tables and the number of shards."""

    references: DataFrame
    filters: DataFrame
    shards: int

    def shard(self) -> Column:
        return F.pmod(F.xxhash64("line"), F.lit(self.shards)).cast("int").alias("shard")


def empty_index(spark: SparkSession, expected_lines: int) -> LineIndex:
    shards = max(1, -(-expected_lines // SHARD_LINES))
    return LineIndex(spark.createDataFrame([], REFERENCES), spark.createDataFrame([], FILTERS), shards)


def save_index(index: LineIndex, folder: str) -> None:
    """Write the index to a new folder."""
    index.references.write.parquet(f"{folder}/references")
    index.filters.write.parquet(f"{folder}/filters")
    index.filters.sparkSession.createDataFrame([(index.shards,)], "shards int").write.parquet(f"{folder}/shards")


def load_index(spark: SparkSession, folder: str) -> LineIndex:
    references, filters, shards = (spark.read.parquet(f"{folder}/{part}") for part in ("references", "filters", "shards"))
    return LineIndex(references, filters, shards.first()["shards"])


def _update(index: LineIndex, references: DataFrame, touched: DataFrame, min_docs: int) -> LineIndex:
    """The index with new references, and filters that follow the lines in ``touched``."""

    def counts(table: DataFrame, name: str) -> DataFrame:
        # Counted before the join, so a very common line shrinks to one row in each map task.
        return table.groupBy("line").agg(F.count("*").alias(name)).join(touched, "line", "left_semi")

    was = counts(index.references, "was") if not index.references.isEmpty() else index.references.select("line", F.lit(0).alias("was"))
    changed = touched.join(was, "line", "left").join(counts(references, "now"), "line", "left")
    before, after = (F.coalesce(c, F.lit(0)) >= min_docs for c in ("was", "now"))
    changed = changed.select("line", after.alias("add"), index.shard()).filter(before != after)

    def rebuild(key: tuple, filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        gone, new = _values(changes["line"][~changes["add"]]), _values(changes["line"][changes["add"]])
        old = filters.iloc[0] if len(filters) else None
        if old is None:
            size = 1 << max(4, int(len(new) / SLOTS / 0.8).bit_length())
            while not (cuckoo := CuckooFilter(size)).add(new):
                size *= 2
        else:
            cuckoo = CuckooFilter(int(old["buckets"]), old["fingerprints"])
            cuckoo.remove(gone)
            if not cuckoo.add(new):
                return pd.DataFrame({"shard": [key[0]], "buckets": [0], "fingerprints": [b""]})
        return pd.DataFrame({"shard": [key[0]], "buckets": [cuckoo.buckets], "fingerprints": [cuckoo.table.tobytes()]})

    filters = index.filters.groupBy("shard").cogroup(changed.groupBy("shard")).applyInPandas(rebuild, FILTERS).checkpoint()
    if not filters.filter("buckets = 0").isEmpty():  # a filter is full: build all anew from the references
        fresh = LineIndex(references.limit(0), filters.limit(0), index.shards)
        return _update(fresh, references, references.select("line").distinct(), min_docs)
    return LineIndex(references, filters, index.shards)


def insert_documents(index: LineIndex, docs: DataFrame, min_docs: int = MIN_DOCS) -> LineIndex:
    """The index with the lines of ``docs`` added. Adding a document twice changes nothing."""
    lines = document_lines(docs).checkpoint()
    references = index.references.unionByName(lines).distinct().checkpoint()
    return _update(index, references, lines.select("line").distinct(), min_docs)


def delete_documents(index: LineIndex, doc_ids: DataFrame, min_docs: int = MIN_DOCS) -> LineIndex:
    """The index without the documents named in ``doc_ids`` (column ``doc_id``)."""
    gone = index.references.join(doc_ids, "doc_id", "left_semi")
    references = index.references.join(doc_ids, "doc_id", "left_anti").checkpoint()
    return _update(index, references, gone.select("line").distinct(), min_docs)


def repeated_lines(index: LineIndex, lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``line, newest`` for those of the distinct ``lines`` that are repeated: the largest id holding each."""

    def probe(key: tuple, filters: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(filters) or not len(asked):
            return asked[["line"]][:0]
        cuckoo = CuckooFilter(int(filters["buckets"][0]), filters["fingerprints"][0])
        return asked[["line"]][cuckoo.has(_values(asked["line"]))]

    asked = lines.select("line", index.shard()).groupBy("shard")
    known = index.filters.groupBy("shard").cogroup(asked).applyInPandas(probe, "line binary")
    counted = index.references.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("newest"))
    return counted.filter(F.col("docs") >= min_docs).drop("docs").join(known, "line", "left_semi")


def clean_documents(index: LineIndex, docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` for every row of ``docs``, by the index as it stands.

    Lines whose key has at least 20 characters and occurs in at least ``min_docs`` documents
    of the index go from all documents but the one with the largest id; a line repeated within
    a document goes or stays in all its places. Null and empty texts are one empty line. Rows
    with a null ``doc_id`` keep all lines, and rows that share an id count as one document.
    """
    lines = document_lines(docs).distinct()
    # Written first, so Spark can split the shuffle of a line that very many documents hold.
    repeated = repeated_lines(index, lines.select("line").distinct(), min_docs).checkpoint()
    dropped = lines.join(repeated, "line").filter("doc_id < newest").groupBy("doc_id").agg(F.collect_list("line").alias("dropped"))

    @F.pandas_udf("n_lines bigint, n_dropped bigint, text string")
    def cut(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, dropped):
            parts = text.split("\n")
            gone = set() if gone is None else set(gone)
            kept = [p for p in parts if line_hash(p) not in gone] if gone else parts
            rows.append((len(parts), len(parts) - len(kept), "\n".join(kept)))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])

    joined = docs.select("doc_id", text_of().alias("text")).join(dropped, "doc_id", "left")
    return joined.select("doc_id", cut.asNondeterministic()("text", "dropped").alias("c")).select("doc_id", "c.*")
