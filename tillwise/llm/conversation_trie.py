"""Prefix trie of conversations: which openings they share, and how much text that saves.

A node is a distinct sequence of first turns. Each conversation becomes one row that holds
the hashes of its turns. Sorted by them, the conversations below a node stand side by side,
so a range of rows (a shard) is a piece of the trie, and a conversation with very many
copies or a very common first turn spreads over several shards.

Within a shard, every distinct prefix gets a slot of a minimal perfect hash table. Counts
are scattered into flat arrays by slot, and added up through the slots of the parents, the
deepest nodes first. Only prefixes of a shard's first or last conversation can also occur
in other shards. These open nodes, at most two for each shard and depth, are merged by the
same table in one more task.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import text_of

TURNS_PER_SHARD = 500_000
# A row of ``ends`` lists at most so many conversations.
IDS_PER_ROW = 10_000
WORD = r"[^\x20\x09-\x0D]+"
MIX = np.uint64(0x9E3779B97F4A7C15)

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PIECE = (
    "shard int, node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, words bigint, open boolean, top boolean, ends array<bigint>"
)
MERGED = (
    "shard int, node binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, listed boolean"
)


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    h = (keys[:, 0] + np.uint64(level)) * MIX
    h = ((h ^ (h >> np.uint64(32))) + keys[:, 1]) * MIX
    return ((h ^ (h >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class SlotTable:
    """A minimal perfect hash: each of n distinct 128-bit keys has its own slot from 0 to n - 1.

    Keys that are alone at their place of a level settle there; the others try the next
    level. Every slot remembers its key, so a key that isn't in the table gets no slot.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, settled, left = [], 0, keys
        while len(left):
            size = 2 * len(left) + 1
            at = _place(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(np.where(alone, settled + np.cumsum(alone) - 1, -1))
            settled += int(alone.sum())
            left = left[~alone[at]]
        self.keys = np.zeros_like(keys)
        self.keys[self._find(keys)] = keys

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots, todo = np.full(len(keys), -1), np.arange(len(keys))
        for level, held in enumerate(self.levels):
            slots[todo] = held[_place(keys[todo], level, len(held))]
            todo = todo[slots[todo] < 0]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the table doesn't hold."""
        found = self._find(keys)
        return np.where((found >= 0) & (self.keys[found] == keys).all(axis=1), found, -1)


def _add_up(depth: np.ndarray, parent: np.ndarray, passing: np.ndarray, columns: list[np.ndarray]) -> None:
    """Add each passing node's values to its parent's, the deepest nodes first."""
    order = np.argsort(-depth, kind="stable")
    order = order[passing[order] & (parent[order] >= 0)]
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        for column in columns:
            np.add.at(column, parent[level], column[level])


def _prefixes(batches) -> tuple[np.ndarray, ...]:
    """One entry for each conversation and depth: key, depth, words, and the conversations' own arrays."""
    shard, ids, paths, words = 0, [], [], []
    for pdf in batches:
        if len(pdf):
            shard = int(pdf["shard"].iloc[0])
        ids.append(pdf["conv_id"].to_numpy(np.int64))
        paths.extend(pdf["path"])
        words.extend(pdf["words"])
    ids = np.concatenate(ids) if ids else np.zeros(0, np.int64)
    length = np.array([len(w) for w in words], np.int64)
    first = np.cumsum(length + 1) - length - 1
    depth = np.arange(int((length + 1).sum())) - np.repeat(first, length + 1)
    turn = depth > 0
    parts = np.zeros((len(depth), 2), np.uint64)
    parts[turn] = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    # A prefix's key adds up its turns, each mixed with its place.
    parts = (parts ^ (depth.astype(np.uint64)[:, None] * MIX)) * MIX
    parts = (parts ^ (parts >> np.uint64(31))) * MIX
    parts[~turn] = 0
    total = np.cumsum(parts, axis=0, dtype=np.uint64)
    keys = total - np.repeat(total[first], length + 1, axis=0)
    spoken = np.zeros(len(depth), np.int64)
    spoken[turn] = np.concatenate(words) if turn.any() else 0
    return shard, ids, length, first, depth, keys, spoken


def _shard_nodes(batches):
    """The nodes of one shard; those that may go on in other shards are marked as open."""
    shard, ids, length, first, depth, keys, spoken = _prefixes(batches)
    if not len(ids):
        return
    owner = np.repeat(np.arange(len(ids)), length + 1)
    # In sorted order a prefix is new where the conversation before has another one at its depth.
    before = np.maximum(owner - 1, 0)
    met = (owner > 0) & (depth <= length[before])
    met &= (keys[np.where(met, first[before] + depth, 0)] == keys).all(axis=1)
    table = SlotTable(keys[~met])
    slot, n = table.slots(keys), int((~met).sum())

    level, own_words, conv = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    level[slot], own_words[slot] = depth, spoken
    np.minimum.at(conv, slot, ids[owner])
    n_convs = np.bincount(slot, minlength=n)
    parent = np.full(n, -1)
    child = depth > 0
    parent[slot[child]] = slot[np.flatnonzero(child) - 1]
    opened = np.zeros(n, bool)
    for i in (0, len(ids) - 1):
        opened[slot[first[i] : first[i] + length[i] + 1]] = True

    n_children = np.bincount(parent[(parent >= 0) & ~opened], minlength=n)
    leaves = (~opened & (n_children == 0)).astype(np.int64)
    saved = np.where(opened, 0, (n_convs - 1) * own_words)
    _add_up(level, parent, ~opened, [leaves, saved])

    last = slot[first + length]
    order = np.lexsort((ids, last))
    cuts = np.flatnonzero(np.diff(last[order])) + 1
    ends = {int(last[group[0]]): ids[group] for group in np.split(order, cuts)}
    names = [k.tobytes() for k in table.keys]
    for start in range(0, n, IDS_PER_ROW):
        part = np.arange(start, min(n, start + IDS_PER_ROW))
        up = parent[part]
        top = (up >= 0) & opened[up] & ~opened[part]
        yield pd.DataFrame(
            {
                "shard": shard,
                "node": [names[i] for i in part],
                "parent": [names[i] if i >= 0 else None for i in up],
                "depth": level[part],
                "conv_id": conv[part],
                "parent_conv_id": pd.array(np.where(up >= 0, conv[up], 0), "Int64").copy(),
                "n_convs": n_convs[part],
                "n_children": n_children[part],
                "n_leaves": leaves[part],
                "saved_tokens": saved[part],
                "words": own_words[part],
                "open": opened[part],
                "top": top,
                "ends": [ends[i][:IDS_PER_ROW] if i in ends else None for i in part],
            }
        )
    # The rest of long lists goes into rows without a depth, which are no nodes.
    for i, members in ends.items():
        for start in range(IDS_PER_ROW, len(members), IDS_PER_ROW):
            yield pd.DataFrame({"shard": [shard], "node": [names[i]], "ends": [members[start : start + IDS_PER_ROW]]}).reindex(
                columns=[c.split()[0] for c in PIECE.split(", ")]
            )


def _merge_open(batches):
    """The final values of the open nodes, once for each shard that holds them."""
    parts = [pdf for pdf in batches if len(pdf)]
    if not parts:
        return
    pdf = pd.concat(parts, ignore_index=True)
    keys = np.frombuffer(b"".join(pdf["node"]), np.uint64).reshape(-1, 2)
    listed = ~pdf["node"].duplicated().to_numpy()
    table = SlotTable(keys[listed])
    slot, n = table.slots(keys), int(listed.sum())
    depth, words, conv = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    depth[slot], words[slot] = pdf["depth"], pdf["words"]
    np.minimum.at(conv, slot, pdf["conv_id"].to_numpy(np.int64))
    parent = np.full(n, -1)
    child = pdf["parent"].notna().to_numpy()
    parent[slot[child]] = table.slots(np.frombuffer(b"".join(pdf["parent"][child]), np.uint64).reshape(-1, 2))
    n_convs, n_children, leaves, saved = (np.zeros(n, np.int64) for _ in COUNTS)
    for column, name in zip((n_convs, n_children, leaves, saved), COUNTS):
        np.add.at(column, slot, pdf[name].to_numpy(np.int64))
    n_children += np.bincount(parent[parent >= 0], minlength=n)
    leaves += n_children == 0
    saved += (n_convs - 1) * words
    _add_up(depth, parent, np.ones(n, bool), [leaves, saved])
    up = parent[slot]
    yield pd.DataFrame(
        {
            "shard": pdf["shard"],
            "node": pdf["node"],
            "depth": depth[slot],
            "conv_id": conv[slot],
            "parent_conv_id": pd.Series(np.where(up >= 0, conv[up], 0)).astype("Int64").mask(up < 0),
            "n_convs": n_convs[slot],
            "n_children": n_children[slot],
            "n_leaves": leaves[slot],
            "saved_tokens": saved[slot],
            "listed": listed,
        }
    )


@dataclass
class ConversationTrie:
    """``nodes`` has one row per distinct sequence of first turns, the root (no turns) included:
    ``node`` (its key), ``depth``, ``conv_id`` and ``parent_conv_id`` (the smallest conversation that
    starts with it, and with its parent), ``n_convs`` (conversations that start with it),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree) and ``saved_tokens`` (words that
    needn't be processed again if each node of the subtree is processed once).

    ``ends`` says which conversations end at a node: ``node, shard, ends``, an ascending list.
    Long lists are cut into several rows, whose order is that of shard and first entry.
    """

    nodes: DataFrame
    ends: DataFrame


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words``: the turns' hashes, 16 bytes each, and their numbers of words."""
    role, text = text_of("role"), text_of("text")
    spoken = F.struct(
        "turn",
        role.alias("role"),
        F.md5(F.concat_ws(" ", F.octet_length(role), role, text).cast("binary")).alias("hash"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), spoken.alias("turn"))
    if conversations is not None:
        known = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"))
        rows = rows.unionByName(known.distinct().withColumn("turn", F.lit(None)))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.hash", "")).alias("path"), F.col("t.words").alias("words"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = TURNS_PER_SHARD) -> ConversationTrie:
    """The prefix trie of ``turns`` (``conv_id, turn, role, text``).

    Turns go by number, nulls first; turns that share a number go by role, then by a hash of
    role and text. Null roles and texts count as empty. Rows without a ``conv_id`` belong to
    no conversation. Repeated rows are turns like others. ``conversations`` may name more
    conversations, which have no turns. Without any conversation there are no nodes. Other
    columns are ignored.
    """
    paths = turn_paths(turns, conversations).checkpoint()
    spark = paths.sparkSession
    size = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // turns_per_shard))
    ranged = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    pieces = ranged.withColumn("shard", F.spark_partition_id()).mapInPandas(_shard_nodes, PIECE).checkpoint()

    columns = ["node", "depth", "conv_id", "parent_conv_id", *COUNTS]
    merged = pieces.filter("open").drop("ends").repartition(1).mapInPandas(_merge_open, MERGED).checkpoint()
    closed = pieces.filter("not open")
    # Children of open nodes learn their parent's smallest conversation within their own shard.
    parents = merged.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("parents_first"))
    below = closed.filter("top").join(parents, ["shard", "parent"]).withColumn("parent_conv_id", F.col("parents_first"))
    nodes = closed.filter("not top").select(columns).unionByName(below.select(columns))
    return ConversationTrie(
        nodes.unionByName(merged.filter("listed").select(columns)), pieces.filter("ends is not null").select("node", "shard", "ends")
    )


def hash_of_ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the comma-joined ids of the conversations that end at a node.

    The lists are read as a stream in their order, so a node where very many end needs no more memory.
    """

    def digest(batches):
        node, running = None, None
        for pdf in batches:
            done = []
            for key, ids in zip(pdf["node"], pdf["ends"]):
                text = ",".join(map(str, ids.tolist())).encode()
                if key == node:
                    running.update(b"," + text)
                    continue
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = key, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])

    ordered = ends.repartition("node").sortWithinPartitions("node", "shard", F.col("ends")[0])
    return ordered.mapInPandas(digest, "node binary, ends_sha256 string")


def describe_trie(trie: ConversationTrie) -> DataFrame:
    """The nodes of a trie, with a hash of the conversations that end at each instead of its key."""
    hashed = trie.nodes.join(hash_of_ends(trie.ends), "node", "left")
    return hashed.select(
        *[c for c in trie.nodes.columns if c != "node"], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
