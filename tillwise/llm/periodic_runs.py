"""Finds every stretch of text that repeats with some period, such as looping model output.

A run is a longest possible stretch of words in which words ``period`` apart are equal, at
least twice as long as its period. A passage can hold many runs, also within each other.

Periods below ``SHORT`` are found by direct scans: blocks of four words are compared with
those one lag further on. For longer ones, each scale covers the periods from W to 2W - 1
with blocks of W / 2 words. Of every W words, the block with the smallest hash is chosen.
Inside a run, the choices repeat at the distance of the period, so two equal chosen blocks
at such a distance are a seed, which is compared word by word in both directions.

Blocks that repeat themselves within half their length would seed each other without end.
They lie in runs of earlier scales and are never chosen. The only runs this hides join two
runs of one short period, and are seeded from those.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import text_of

# A run has at least this many words.
SHORTEST_RUN = 12
SHORT = 16
# Texts are searched together until they hold so many words.
WORDS_AT_ONCE = 300_000
MIX = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.iinfo(np.uint64).max

Runs = list[tuple[int, int, int]]  # start, end, period


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    h = (left ^ (left >> np.uint64(32))) * MIX + right
    return (h ^ (h >> np.uint64(29))) * MIX


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start of two arrays."""
    done, step = 0, 64
    while done < min(len(a), len(b)):
        n = min(step, len(a) - done, len(b) - done)
        other = a[done : done + n] != b[done : done + n]
        if other.any():
            return done + int(other.argmax())
        done, step = done + n, step * 4
    return done


def _grow(words: np.ndarray, at: np.ndarray, lag: np.ndarray) -> Runs:
    """The runs around seeds: places that equal those one lag further on."""
    found, order = [], np.lexsort((at, lag))
    last, until = 0, 0
    for i, p in zip(at[order].tolist(), lag[order].tolist()):
        if p == last and i < until:
            continue
        last, until = p, i + _common(words[i:], words[i + p :])
        start = i - _common(words[:i][::-1], words[: i + p][::-1])
        if until + p - start >= max(SHORTEST_RUN, 2 * p):
            found.append((start, until + p, p))
    return found


def _chosen(values: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest value, the first of equal ones, in each window of ``width`` values."""
    n = len(values)
    coded = np.full(-(-n // width) * width, NEVER)
    coded[:n] = np.where(values == NEVER, NEVER, (values & ~np.uint64(0xFFFFFFFF)) | np.arange(n, dtype=np.uint64))
    rows = coded.reshape(-1, width)
    # A window is the end of one row and the start of the next.
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
    least = least[np.flatnonzero(np.diff(least, prepend=NEVER))]
    return np.unique((least[least != NEVER] & np.uint64(0xFFFFFFFF)).astype(np.int64))


def _seeds(blocks: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal chosen blocks whose distance is in [scale, 2 * scale)."""
    if len(blocks) <= scale // 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = _chosen(blocks, scale // 2 + 1)
    places = places[np.lexsort((places, blocks[places]))]
    value, at, lag = blocks[places], [places[:0]], [places[:0]]
    for ahead in range(1, len(places)):
        gap = places[ahead:] - places[:-ahead]
        near = (value[ahead:] == value[:-ahead]) & (gap < 2 * scale)
        if not near.any():
            break
        near &= gap >= scale
        at.append(places[:-ahead][near])
        lag.append(gap[near])
    return np.concatenate(at), np.concatenate(lag)


def _joints(words: np.ndarray, runs: Runs, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Seeds where a run of a short period meets another one of the same period."""
    at, lag = [], []
    short = sorted((p, s, e) for s, e, p in runs if p <= scale // 4 and e - s >= scale)
    for (p, s, e), (q, s2, e2) in zip(short, short[1:]):
        if p != q or s2 > e:
            continue
        # The second run repeats the first one, shifted by ``turn`` words and any number of periods.
        turn = next((r for r in range(p) if np.array_equal(words[s + r : s + r + p], words[s2 : s2 + p])), None)
        if turn is not None:
            lags = np.arange(scale, 2 * scale)
            lags = lags[(lags - (s2 - s - turn)) % p == 0]
            start, end = np.maximum(s, s2 - lags), np.minimum(e, e2 - lags)
            fits = end - start >= lags
            at.append(start[fits])
            lag.append(lags[fits])
    return np.concatenate(at or [np.zeros(0, np.int64)]), np.concatenate(lag or [np.zeros(0, np.int64)])


def find_runs(texts: list[np.ndarray]) -> list[Runs]:
    """The runs of each text, by start and period. Texts are arrays of non-negative word numbers."""
    sizes = np.array([len(t) for t in texts], np.int64)
    # Each text ends in a number of its own, which equals no other, so no run crosses it.
    words = np.concatenate([np.append(t, -1 - i) for i, t in enumerate(texts)] or [np.zeros(0, np.int64)]).astype(np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    runs: Runs = []

    blocks = _join(words.view(np.uint64) * MIX, np.uint64(0))
    for half in (1, 2):
        blocks = _join(blocks[: max(0, len(blocks) - half)], blocks[half:])
    for lag in range(1, min(SHORT, len(blocks))):
        # The equal words of a run are so many that one of these blocks lies among them.
        step = max(SHORTEST_RUN, 2 * lag) - lag - 3
        left, right = blocks[: len(blocks) - lag : step], blocks[lag::step]
        at = np.flatnonzero(left == right[: len(left)]) * step
        runs += _grow(words, at, np.full(len(at), lag))

    # Each scale reads only texts that are long enough for its periods.
    scale, width, place = SHORT, 4, np.arange(len(words))
    while len(sizes) and sizes.max() >= 2 * scale:
        keep = np.repeat(sizes >= 2 * scale, sizes + 1)
        if not keep.all():
            place, sizes = place[keep], sizes[sizes >= 2 * scale]
            blocks = np.append(blocks, np.zeros(len(keep) - len(blocks), np.uint64))[keep]
        blocks = _join(blocks[: len(blocks) - width], blocks[width:])
        width *= 2
        part, usable = words[place], blocks.copy()
        here = [(int(i), int(i) + e - s, p) for i, (s, e, p) in zip(np.searchsorted(place, [r[0] for r in runs]), runs)
                if i < len(place) and place[i] == s]
        for s, e, p in here:
            if p <= width // 2 and e - s >= width:
                usable[s : e - width + 1] = NEVER
        for at, lag in (_seeds(usable, scale), _joints(part, here, scale)):
            runs += [(int(place[s]), int(place[s]) + e - s, p) for s, e, p in _grow(part, at, lag)]
        scale *= 2

    # A multiple of a run's period gives the same stretch; the smallest one counts.
    periods: dict[tuple[int, int], int] = {}
    for s, e, p in runs:
        periods[s, e] = min(p, periods.get((s, e), p))
    result: list[Runs] = [[] for _ in texts]
    for (s, e), p in periods.items():
        text = int(np.searchsorted(first, s, side="right")) - 1
        result[text].append((s - int(first[text]), e - int(first[text]), p))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in result]


def collapse(words: list[bytes], runs: Runs) -> str:
    """The words joined by single spaces, with only the first period of each run."""
    if runs:
        cover = np.zeros(len(words) + 1, np.int64)
        for start, end, period in runs:
            cover[start + period] += 1
            cover[end] -= 1
        words = [w for w, c in zip(words, np.cumsum(cover)) if c == 0]
    return b" ".join(words).decode()


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``.

    ``runs`` is an array of (start, length, period) in words, by start and period. Words are
    parted by ASCII white space. ``collapsed`` is the text without repetitions: its words,
    joined by single spaces, but for those that lie beyond the first period of a run. Null,
    empty and blank texts have no runs and collapse to the empty text. Repeated rows get
    equal results, and other columns are ignored.
    """

    def search(texts: list[list[bytes]]) -> list[Runs]:
        flat = np.array([w for t in texts for w in t], object)
        numbers = pd.factorize(flat)[0] if len(flat) else np.zeros(0, np.int64)
        return find_runs(np.split(numbers, np.cumsum([len(t) for t in texts])[:-1]))

    @F.pandas_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def scan(batch: pd.Series) -> pd.DataFrame:
        runs, collapsed, held, size = [], [], [], 0
        for i, text in enumerate(batch):
            held.append(text.encode().split())
            size += len(held[-1])
            if size >= WORDS_AT_ONCE or i == len(batch) - 1:
                for words, found in zip(held, search(held)):
                    runs.append([{"start": s, "length": e - s, "period": p} for s, e, p in found])
                    collapsed.append(collapse(words, found))
                held, size = [], 0
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return docs.select("doc_id", scan.asNondeterministic()(text_of()).alias("found")).select("doc_id", "found.*")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row of plain values for each row of ``find_periodic_runs``: the longest run, and hashes of all results.

    The longest run is the earliest of equally long ones, then the one with the smallest period.
    """
    key = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    longest = F.array_max(key)["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("run"), lines.alias("lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        *[F.col(f"run.{c}").alias(c) for c in ("start", "length", "period")],
        F.floor(F.col("run.length") * 1000 / F.col("run.period")).alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
