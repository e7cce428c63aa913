"""A byte-level convolutional network that tells good prose from junk, in numpy.

The network reads the bytes of the whole text. Each byte is coded together with one more
bit: whether the four bytes that end there stood at most ``LAGS`` bytes earlier as well,
which is how stuttering text looks. Narrow filters slide over the codes, and their
responses are averaged over overlapping chunks. A second layer of filters rates each
chunk, the strongest response of each filter over all chunks is kept, and these maxima
are combined into one probability. A junk passage anywhere in a long text can so decide.

Training takes at most ``SAMPLE`` texts of each label, chosen by a hash; the bound keeps
the driver's share small however many labels there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import text_of

SAMPLE = 600
CHUNK = 128
LAGS = 24
CODES = 512
TAPS = 3
NARROW = 8
WIDE = 16
EPOCHS = 6
BATCH = 16
RATE = 0.01
# Texts are read in stretches of this many chunks, so memory does not grow with their length.
STRETCH = 2048


def byte_codes(text: str) -> np.ndarray:
    """The text's bytes between two spaces, plus 256 where the last four bytes stood shortly before."""
    data = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass") + b" ", np.uint8)
    codes = data.astype(np.int64)
    if len(data) > 4:
        wide = data.astype(np.uint32)
        fours = wide[3:] | wide[2:-1] << 8 | wide[1:-2] << 16 | wide[:-3] << 24
        met = np.zeros(len(fours), bool)
        for lag in range(1, min(LAGS, len(fours) - 1) + 1):
            met[lag:] |= fours[lag:] == fours[:-lag]
        codes[3:] += 256 * met
    return codes


@dataclass
class Network:
    taps: np.ndarray  # TAPS x CODES x NARROW: the narrow filters, by byte code
    taps_bias: np.ndarray
    chunk: np.ndarray  # NARROW x WIDE: the chunk filters
    chunk_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @staticmethod
    def fresh(seed: int = 3) -> Network:
        rng = np.random.default_rng(seed)
        return Network(
            rng.normal(0, 0.3, (TAPS, CODES, NARROW)).astype(np.float32),
            np.zeros(NARROW, np.float32),
            rng.normal(0, 0.5, (NARROW, WIDE)).astype(np.float32),
            np.zeros(WIDE, np.float32),
            rng.normal(0, 0.3, WIDE).astype(np.float32),
            np.zeros(1, np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.taps, self.taps_bias, self.chunk, self.chunk_bias, self.out, self.out_bias]

    def narrow(self, codes: np.ndarray) -> np.ndarray:
        """Responses of the narrow filters at each place where all their taps fit."""
        n = max(1, len(codes) - TAPS + 1)
        total = self.taps_bias + self.taps[0][codes[:n]]
        for k in range(1, min(TAPS, len(codes))):
            total += self.taps[k][codes[k : k + n]]
        return np.maximum(total, 0)

    def chunks(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean narrow responses of each chunk, and the start of each chunk. Chunks overlap by half."""
        half = CHUNK // 2
        places = max(1, len(codes) - TAPS + 1)
        starts = np.arange(0, max(1, places - half), half)
        means = np.empty((len(starts), NARROW), np.float32)
        for i in range(0, len(starts), STRETCH):
            group = starts[i : i + STRETCH]
            seen = self.narrow(codes[group[0] : group[-1] + CHUNK + TAPS - 1])
            halves = np.add.reduceat(seen, np.arange(0, len(seen), half), axis=0)
            sizes = np.minimum(group - group[0] + CHUNK, len(seen)) - (group - group[0])
            sums = halves[: len(group)].copy()
            following = halves[1 : len(group) + 1]
            sums[: len(following)] += following
            means[i : i + len(group)] = sums / sizes[:, None]
        return means, starts

    def score(self, text: str) -> float:
        means, _ = self.chunks(byte_codes(text))
        strongest = np.maximum(means @ self.chunk + self.chunk_bias, 0).max(axis=0)
        return float(1 / (1 + np.exp(-np.clip(strongest @ self.out + self.out_bias[0], -30, 30))))

    def gradient(self, codes: np.ndarray, label: int, into: list[np.ndarray]) -> None:
        """Add the gradient of the log loss on one text to ``into``."""
        means, starts = self.chunks(codes)
        responses = means @ self.chunk + self.chunk_bias
        best = responses.argmax(axis=0)
        strongest = np.maximum(responses[best, np.arange(WIDE)], 0)
        error = 1 / (1 + np.exp(-np.clip(strongest @ self.out + self.out_bias[0], -30, 30))) - label
        into[4] += error * strongest
        into[5] += error
        # Only the chunk with the strongest response teaches a filter.
        back = error * self.out * (strongest > 0)
        into[2] += means[best].T * back
        into[3] += back
        for c in np.unique(best[back != 0]):
            to_means = self.chunk[:, best == c] @ back[best == c]
            part = codes[starts[c] : starts[c] + CHUNK + TAPS - 1]
            seen = self.narrow(part)
            to_seen = (seen > 0) * (to_means / len(seen)).astype(np.float32)
            into[1] += to_seen.sum(axis=0)
            for k in range(min(TAPS, len(part))):
                np.add.at(into[0][k], part[k : k + len(seen)], to_seen)


def train(texts: list[str], labels: list[int], seed: int = 3) -> Network:
    """Fit a network by Adam on the log loss; both labels weigh alike."""
    network, rng = Network.fresh(seed), np.random.default_rng(seed)
    coded, labels = [byte_codes(t) for t in texts], np.array(labels, dtype=int)
    share = np.bincount(labels, minlength=2) / max(1, len(labels))
    mean = [np.zeros_like(w) for w in network.weights()]
    square = [np.zeros_like(w) for w in network.weights()]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(coded))
        for start in range(0, len(order), BATCH):
            step += 1
            total = [np.zeros_like(w) for w in network.weights()]
            for label in (0, 1):
                part = [np.zeros_like(w) for w in total]
                for i in order[start : start + BATCH]:
                    if labels[i] == label:
                        network.gradient(coded[i], label, part)
                for t, p in zip(total, part):
                    t += p * (0.5 / max(share[label], 1e-9) / BATCH)
            for w, g, m, v in zip(network.weights(), total, mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return network


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, never teaches the network."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[list[str], list[int]]:
    """At most ``sample`` texts of each label, by the order of a hash of their ids."""
    usable = labels.filter(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = [usable.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]).dropDuplicates(["doc_id"]))
    rows = docs.select("doc_id", text_of().alias("text")).join(ids, "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return [r["text"] for r in rows], [r["quality"] for r in rows]


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the probability of quality label 1, from the whole text alone. Null and
    empty texts get the score of an empty text, and repeated rows equal scores. Labels that
    are null or not 0 or 1 are ignored; without any usable label all scores are 0.5.
    """
    texts, known = training_texts(docs, labels, sample)
    model = train(texts, known) if texts else None

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) if model else 0.5 for t in texts], dtype="float64")

    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.asNondeterministic()(text_of()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
