"""Similarity join of documents on their word n-grams, with exact Jaccard values.

1. Texts with equal n-gram sets are collapsed to one node, however many copies there are.
2. MinHash banding proposes pairs. The number of bands follows from the target recall at
   the threshold: a pair of similarity s shares a band with 1 - (1 - s^rows)^bands. Nodes
   are shuffled on their band hashes, each band as a star around its smallest node, so a
   bucket of n nodes costs n rows.
3. Nodes that the bands connect form a candidate group. Within a group every pair is
   verified on the full n-gram sets. Large groups are cut into blocks, and each pair of
   blocks is one task, so no task holds a whole group and no pair is ever written out:
   a task returns link counts per node and the links of a spanning forest.
4. The verified links' connected components are the near-duplicate classes.

Nodes are named by a 64-bit hash of their n-gram set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import text_of

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.995
ROWS = 6
# A block of a candidate group holds about so many nodes, or so many n-grams.
BLOCK_NODES = 1024
BLOCK_GRAMS = 2_000_000
# N-grams compared at once within a pair of blocks.
SLICE = 4096


def bands_for(recall: float, threshold: float = THRESHOLD, rows: int = ROWS) -> int:
    """Bands needed so that a pair at the threshold shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def gram_set(text: str, n: int = NGRAM) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams; a shorter text is one gram."""
    words = np.array([xxhash.xxh64_intdigest(w) for w in text.encode("utf-8", "surrogatepass").split()], np.uint64)
    if not len(words):
        return words
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        grams = (grams ^ words[i : i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def node_of(grams: np.ndarray) -> int | None:
    """The name of an n-gram set; the empty set has none."""
    return xxhash.xxh64_intdigest(grams.tobytes()) - (1 << 63) if len(grams) else None


def band_hashes(grams: np.ndarray, bands: int, rows: int = ROWS) -> np.ndarray:
    """One 64-bit hash per band over the minima of ``rows`` hash functions."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 32, bands * rows, dtype=np.uint32)[:, None] | np.uint32(1)
    offsets = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)[:, None]
    short = (grams >> np.uint64(32)).astype(np.uint32)
    minima = np.full(bands * rows, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(short), SLICE):
        minima = np.minimum(minima, (short[None, i : i + SLICE] * factors + offsets).min(axis=1))
    out = np.zeros(bands, np.uint64)
    for column in minima.reshape(bands, rows).T.astype(np.uint64):
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def text_key() -> Column:
    """With the ``doc_id``, this tells rows apart that share an id or have none."""
    return F.xxhash64(text_of()).alias("text_key")


def sign(docs: DataFrame, bands: int, n: int = NGRAM) -> DataFrame:
    """``doc_id, text_key, node, bands``: the node is null for texts without words."""

    @F.pandas_udf("node bigint, bands array<bigint>")
    def signatures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            nodes, hashes = [], []
            for text in batch:
                grams = gram_set(text, n)
                nodes.append(node_of(grams))
                hashes.append(band_hashes(grams, bands) if len(grams) else None)
            yield pd.DataFrame({"node": pd.Series(nodes, dtype="Int64"), "bands": pd.Series(hashes, dtype=object)})

    signed = docs.select("doc_id", text_key(), signatures.asNondeterministic()(text_of()).alias("s"))
    return signed.select("doc_id", "text_key", "s.node", "s.bands")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the smallest node it is connected to.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to
    its smallest one, then its smaller ones are. Both shrink every component towards a star
    and need only minima, which combine before the shuffle.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        stars = small.select("e.*").filter("a > b").distinct().checkpoint()
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            break
        seen = state
    roots = stars.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def shared_grams(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of ``left`` with all of ``right``."""
    if not left or not right:
        return np.zeros((len(left), len(right)), np.float32)
    grams = np.concatenate(left + right)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(g) for g in left + right])
    _, column, n = np.unique(grams, return_inverse=True, return_counts=True)
    common = n[column] > 1
    owner, column = owner[common], column[common]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, SLICE):
        a, b = np.searchsorted(column, [start, start + SLICE])
        has = np.zeros((len(left) + len(right), SLICE), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        out += has[: len(left)] @ has[len(left) :].T
    return out


def verify_blocks(nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, grams: list[np.ndarray], threshold: float):
    """Links between two blocks, or within one where ``left`` is ``right``.

    Returns the number of links of each node, and for each node the root of its tree in a
    spanning forest of the links.
    """
    a, b = [grams[i] for i in left], [grams[i] for i in right]
    shared = shared_grams(a, b)
    sizes = np.array([len(g) for g in grams], np.float64)
    union = sizes[left][:, None] + sizes[right][None, :] - shared
    linked = (shared >= threshold * union - 1e-6) & (nodes[left][:, None] != nodes[right][None, :])
    links = np.zeros(len(nodes), np.int64)
    links[left] += linked @ copies[right]
    if left is not right:
        links[right] += linked.T @ copies[left]
    root = np.arange(len(nodes))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, row in zip(left, linked):
        for j in right[row]:
            if root[j] != root[i]:
                root[find(j)] = find(i)
    return links, nodes[[find(i) for i in range(len(nodes))]]


def link_documents(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, n: int = NGRAM) -> DataFrame:
    """``doc_id, class_id, n_links, class_size`` for every row of ``docs``.

    ``n_links`` is the number of other rows whose n-gram sets have a Jaccard similarity of
    at least ``threshold``, copies included. Rows connected by links form a class, named by
    its smallest ``doc_id``. A text of fewer than ``n`` words is one gram, so it links only
    to texts of the same words; null, empty and blank texts link to nothing and are classes
    of their own. Rows are told apart by id and text, so ids may repeat or be null; a class
    without any id has a null ``class_id``.
    """
    return link_rows(docs, threshold, recall, n).select("doc_id", "class_id", "n_links", "class_size")


def link_rows(docs: DataFrame, threshold: float, recall: float, n: int = NGRAM) -> DataFrame:
    """The columns of ``link_documents``, ``text_key``, and ``first``: whether a row names its class."""
    signed = sign(docs, bands_for(recall, threshold), n).checkpoint()
    worded = signed.filter("node is not null")
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    copies = worded.groupBy("node").agg(F.count("*").alias("copies"), F.min(row).alias("first"), F.first("bands").alias("bands"))
    copies = copies.checkpoint()
    banded = copies.select("node", F.posexplode("bands").alias("band", "hash"))
    star = banded.groupBy("band", "hash").agg(F.min("node").alias("b"), F.count("*").alias("size")).filter("size > 1")
    candidates = banded.join(star, ["band", "hash"]).select(F.col("node").alias("a"), "b").filter("a != b")
    groups = components(candidates)

    # The first document of each node stands for it; only these texts are read again.
    members = groups.join(copies.select("node", "copies", "first"), "node")
    rows = docs.select("doc_id", text_key(), text_of().alias("text"))
    texts = members.join(rows, _same_row(rows, members["first"]))

    @F.pandas_udf("node bigint, grams binary")
    def grams_of(texts: pd.Series) -> pd.DataFrame:
        sets = [gram_set(t, n) for t in texts]
        return pd.DataFrame({"node": pd.Series(map(node_of, sets), dtype="Int64"), "grams": [g.tobytes() for g in sets]})

    sets = texts.select("node", "root", "copies", grams_of.asNondeterministic()("text").alias("s"))
    # Repeated rows give their node's set several times.
    sets = sets.select("node", "root", "copies", "s.grams").dropDuplicates(["node"]).checkpoint()
    sizes = sets.groupBy("root").agg(F.count("*").alias("nodes"), F.sum(F.octet_length("grams") / 8).alias("total"))
    blocks = F.ceil(F.greatest(F.col("nodes") / BLOCK_NODES, F.col("total") / BLOCK_GRAMS)).cast("int")
    blocked = sets.join(sizes.select("root", blocks.alias("blocks")), "root")
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = blocked.select("node", "root", "copies", "grams", "block", other).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def verify(pdf: pd.DataFrame) -> pd.DataFrame:
        grams = [np.frombuffer(g, np.uint64) for g in pdf["grams"]]
        nodes, block = pdf["node"].to_numpy(), pdf["block"].to_numpy()
        left = right = np.flatnonzero(block == pdf["low"][0])
        if pdf["low"][0] != pdf["high"][0]:
            right = np.flatnonzero(block == pdf["high"][0])
        links, to = verify_blocks(nodes, pdf["copies"].to_numpy(), left, right, grams, threshold)
        return pd.DataFrame({"node": nodes, "to": to, "links": links})

    # Spread the pairs of blocks; grouping alone would leave a whole group where its root put it.
    spread = paired.repartition("root", "low", "high").groupBy("root", "low", "high")
    verified = spread.applyInPandas(verify, "node bigint, to bigint, links bigint").checkpoint()
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(verified.select(F.col("node").alias("a"), F.col("to").alias("b")))

    nodes = (
        copies.select("node", "copies", "first")
        .join(links, "node", "left")
        .join(classes, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    named = nodes.groupBy("root").agg(F.min("first").alias("head"), F.sum("copies").alias("class_size"))
    named = nodes.join(named, "root").select(
        "node", "head", "class_size", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = signed.select("doc_id", "text_key", "node").join(named, "node", "left")
    return linked.select(
        "doc_id",
        F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("class_size", F.lit(1)).cast("bigint").alias("class_size"),
        "text_key",
        (F.col("head").isNull() | _same_row(linked, F.col("head"))).alias("first"),
    )


def _same_row(rows: DataFrame, other: Column) -> Column:
    """Whether a row of ``rows`` is the one that ``other`` names."""
    return (rows["text_key"] == other["text_key"]) & rows["doc_id"].eqNullSafe(other["doc_id"])


def keep_one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """The rows of ``docs`` that are the first of their near-duplicate class, columns unchanged.

    Rows that are equal in id and text stay or go together.
    """
    dropped = link_rows(docs, threshold, recall).filter("not first").select("doc_id", "text_key").distinct()
    other = dropped.select(F.struct("doc_id", "text_key").alias("dropped row"))
    same = (F.xxhash64(text_of()) == F.col("dropped row.text_key")) & docs["doc_id"].eqNullSafe(F.col("dropped row.doc_id"))
    return docs.join(other, same, "left_anti")
