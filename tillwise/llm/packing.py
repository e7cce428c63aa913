"""Best-fit packing of documents into fixed-length training sequences.

Only the number of pieces of each length matters for packing, so the problem shrinks to a
histogram with at most ``capacity`` bars, whatever the corpus holds. On it the driver
solves the configuration linear program: how often to use each pattern of lengths that
fits into a sequence. Multiplicative weights raise the price of lengths that the patterns
so far cover too little; a knapsack dynamic program finds the best pattern for the prices.
The solution is rounded to whole sequences, and what the rounding leaves is filled
best-fit, again by length. The pieces themselves never leave the executors: each gets a
rank among the pieces of its length, and the rank names its place in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.common import text_of
from tillwise.llm.encoder import read_tokenizer, worker_encoder

CAPACITY = 2048
# Rounds of reweighting, and the step by which weights change.
ROUNDS = 12
STEP = 0.3
END_OF_TEXT = 0

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"


def cut_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Token pieces of every row: its ids and an end mark, cut only where they exceed ``capacity``.

    All pieces of a long document are full but the first. ``task`` and ``nth`` number the
    pieces of each length within the task that made them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    @F.pandas_udf(f"array<struct<{PIECES.replace(' ', ':').replace(',:', ',')}>>")
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder(shared.value)
        task, met = TaskContext.get().partitionId(), defaultdict(int)

        def pieces(text: str) -> list[tuple]:
            ids = np.append(encoder.array(text), np.uint32(END_OF_TEXT)).astype("<u4")
            rows, start = [], 0
            for end in range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity):
                length = end - start
                rows.append((len(rows), start, length, zlib.crc32(ids[start:end].tobytes()), task, met[length]))
                met[length] += 1
                start = end
            return rows

        for batch in texts:
            yield pd.Series([pieces(t) for t in batch], dtype=object)

    cut_up = docs.select("doc_id", cut.asNondeterministic()(text_of()).alias("pieces"))
    return cut_up.select("doc_id", F.inline("pieces"))


def _best_fills(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack: for each room, the item that ends its most valuable filling (-1: none)."""
    value = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        k = int(np.searchsorted(lengths, room, side="right"))
        value[room] = value[room - 1]
        last[room] = -2 if last[room - 1] != -1 else -1  # -2: leave one place empty
        if k:
            gains = value[room - lengths[:k]] + prices[:k]
            best = int(gains.argmax())
            if gains[best] > value[room]:
                value[room], last[room] = gains[best], best
    return last


def _filling(last: np.ndarray, lengths: np.ndarray, room: int) -> list[int]:
    """The items of the most valuable filling of ``room``."""
    items = []
    while room > 0 and last[room] != -1:
        if last[room] == -2:
            room -= 1
        else:
            items.append(int(last[room]))
            room -= int(lengths[last[room]])
    return items


def fractional_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Approximate solution of the linear program: pattern (item indexes) -> times used.

    Each round prices the lengths once and takes, for every length, the most valuable
    pattern that holds it, in proportion to its demand and weight. Lengths that came out
    short get more weight, and a higher price, in the next round.
    """
    weight = np.ones(len(lengths))
    sequences = float(lengths @ demand) / capacity
    used: dict[tuple[int, ...], float] = defaultdict(float)
    covered = np.zeros(len(lengths))
    for done in range(1, ROUNDS + 1):
        last = _best_fills(lengths, lengths * weight**0.05, capacity)
        share = demand * weight
        share *= sequences / ROUNDS / share.sum()
        for i, times in enumerate(share):
            pattern = [i, *_filling(last, lengths, capacity - int(lengths[i]))]
            used[tuple(sorted(pattern, reverse=True))] += times
            np.add.at(covered, pattern, times)
        short = 1 - covered / (demand * done / ROUNDS)
        weight *= np.exp(STEP * np.clip(short, -1, 1))
    return used


@dataclass
class Plan:
    """Places of all pieces, as runs: pieces ``start`` ... of one length lie ``per`` to a sequence."""

    length: np.ndarray
    start: np.ndarray
    per: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with the given lengths and ranks."""
        key = self.length.astype(np.int64) << 44 | self.start
        run = np.searchsorted(key, length.astype(np.int64) << 44 | rank, side="right") - 1
        turn, slot = np.divmod(rank - self.start[run], self.per[run])
        return self.first_sequence[run] + turn, self.offset[run] + slot * length


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Plan the packing of ``histogram`` (length -> number of pieces)."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    left = np.array([histogram[int(n)] for n in lengths], dtype=np.int64)
    taken = np.zeros(len(lengths), dtype=np.int64)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def use(pattern: list[int] | tuple[int, ...], most: int | None = None) -> None:
        nonlocal sequences
        kinds, per = np.unique(np.array(pattern), return_counts=True)
        times = int((left[kinds] // per).min())
        times = times if most is None else min(times, most)
        if times <= 0:
            return
        offset = 0
        for kind, n in zip(kinds, per):
            runs.append((int(lengths[kind]), int(taken[kind]), int(n), sequences, offset))
            offset += int(n * lengths[kind])
        taken[kinds] += per * times
        left[kinds] -= per * times
        sequences += times

    if len(lengths):
        patterns = fractional_patterns(lengths, left.astype(float), capacity)
        carried = 0.0
        for pattern, times in sorted(patterns.items(), key=lambda x: (-x[1], x[0])):
            carried += times
            whole = int(carried)
            carried -= whole
            if sum(int(lengths[i]) for i in pattern) == capacity:
                use(pattern, whole)
    while left.any():  # every turn uses up at least one length
        room, pattern, free = capacity, [], left.copy()
        open_kinds = np.flatnonzero(free)
        while len(open_kinds):
            k = int(np.searchsorted(lengths[open_kinds], room, side="right"))
            if not k:
                break
            kind = int(open_kinds[k - 1])
            n = min(int(free[kind]), room // int(lengths[kind]))
            pattern += [kind] * n
            free[kind] -= n
            room -= n * int(lengths[kind])
            open_kinds = open_kinds[: k - 1] if free[kind] == 0 or lengths[kind] > room else open_kinds[:k]
        use(pattern)
    columns = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    return Plan(*columns, sequences)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every row with its sequence and the offset there.

    Null and empty texts are a single end mark. Rows that repeat an id are packed one by
    one. An empty table gives no pieces.
    """
    pieces = cut_pieces(docs, capacity, tokenizer).checkpoint()
    # One count per task and length: small beside the pieces, and no length is a hot key.
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = pieces.join(firsts, ["length", "task"]).withColumn("place", place("length", F.col("first") + F.col("nth")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
