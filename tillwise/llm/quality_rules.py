"""Quality rules: word counts, repetition, and compression bands.

The method's own verdict comes from zstandard. Text of ordinary prose compresses to a
well-known share of its size; repeated text compresses much further, and encoded or random
data hardly at all. The share is measured on the whole text and on fixed chunks, so one
bad stretch in a long text is found too, and the limits depend on the length, because
short inputs compress less. Base64 text stays at three quarters of its size, prose well below.

Stuffed text compresses only a little further than prose of the same length, and how far prose
compresses differs between corpora: contracts and manuals go below the junk of another corpus.
So the fixed bands are wide, and closer lower limits are learned from texts known to be clean.
These count compressed bytes a character, as scripts with two or three bytes a character
compress further without being any worse.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import SPACES, text_of
from tillwise.llm.quality_classifier import is_held_out

CHUNK = 4096
LEVEL = 3
# (bytes from, lowest and highest compressed share). Under 128 bytes nothing is judged.
BANDS = [
    (128, 0.42, 1.10),
    (256, 0.40, 0.95),
    (512, 0.38, 0.82),
    (1024, 0.35, 0.75),
    (4096, 0.30, 0.72),
    (16384, 0.25, 0.70),
]
CHUNK_BAND = (0.30, 0.74)
# A text is rejected when more than this share of it lies in chunks outside the band.
BAD_CHUNKS = 0.25

# The margin between the lowest clean text and the limit.
MARGIN = 0.01
# Lengths at which a limit is learned, if at least so many clean texts or chunks are near.
LENGTHS = 2.0 ** np.arange(7, 24)
LEAST_TEXTS = 10
# The bytes of UTF-8 that do not begin a character.
CONTINUED = bytes(range(0x80, 0xC0))

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "compressed_share double, bad_chunks double, in_band boolean"
)
DENSITIES = "stretch int, along double, density double, chunks int, chunk_least double"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = end = 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def chunks_of(data: bytes) -> list[bytes]:
    """Full chunks from the start, and one that ends with the text if a rest is left."""
    chunks = [data[i : i + CHUNK] for i in range(0, len(data) - CHUNK + 1, CHUNK)]
    return chunks + [data[-CHUNK:]] if chunks and len(data) % CHUNK else chunks


def density(data: bytes, size: int) -> float:
    """Compressed bytes a character."""
    return size / max(1, len(data.translate(None, CONTINUED)))


@dataclass(frozen=True)
class LowerLimits:
    """Fewest compressed bytes a character: by the length of the text, and for a chunk."""

    lengths: tuple[float, ...] = ()
    least: tuple[float, ...] = ()
    chunk: float = 0.0

    def at(self, length: int) -> float:
        """The limit for a length, and none outside of the lengths that were learned."""
        return float(np.interp(np.log(length), np.log(self.lengths), self.least, 0, 0)) if self.lengths else 0.0


def clean_densities(text: Column) -> Column:
    """The density of each text, where its length lies between two of ``LENGTHS``, and its chunks."""

    def measured(text: str, compressor) -> tuple:
        data = text.encode("utf-8", "surrogatepass")
        if len(data) < BANDS[0][0]:
            return None, None, None, 0, None
        along, stretch = np.modf(np.log2(len(data)) - np.log2(LENGTHS[0]))
        chunks = [density(c, len(compressor.compress(c))) for c in chunks_of(data)]
        return int(stretch), float(along), density(data, len(compressor.compress(data))), len(chunks), min(chunks, default=None)

    @F.pandas_udf(DENSITIES)
    def densities(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        names = [part.split()[0] for part in DENSITIES.split(", ")]
        return pd.DataFrame([measured(t, compressor) for t in texts], columns=names)

    return densities.asNondeterministic()(text)


def usual_densities(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The usual density at each of ``LENGTHS``, by least squares over all texts, and how many texts are near it.

    Each text counts for the two lengths around its own, between which the usual value follows a straight line.
    """
    near, there, value = 1 - F.col("along"), F.col("along"), F.col("density")
    products = [near * near, near * there, there * there, near * value, there * value, near, there]
    sums = texts.groupBy("stretch").agg(*[F.sum(p) for p in products]).collect()
    # One more length than needed takes the second share of texts beyond the last.
    n = len(LENGTHS) + 1
    squares, values, count = np.zeros((n, n)), np.zeros(n), np.zeros(n)
    for i, aa, ab, bb, a_value, b_value, a, b in sums:
        squares[i : i + 2, i : i + 2] += [[aa, ab], [ab, bb]]
        values[i : i + 2] += a_value, b_value
        count[i : i + 2] += a, b
    return np.linalg.lstsq(squares, values, rcond=None)[0], count


def learn_limits(lowest: list[tuple[float, float]], chunk_least: float | None = None) -> LowerLimits:
    """Limits a margin under the lowest values of clean texts: (length, value) pairs, and the value for a chunk."""
    chunk = 0.0 if chunk_least is None else chunk_least - MARGIN
    return LowerLimits(tuple(length for length, _ in lowest), tuple(value - MARGIN for _, value in lowest), chunk)


def limits_from_labels(docs: DataFrame, labels: DataFrame) -> LowerLimits:
    """Limits learned from all documents labelled as good, without those held out for tests.

    The texts are measured where they are read, so only their measures are joined with the labels.
    """
    good = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1")
    measured = docs.filter(~is_held_out(F.col("doc_id"))).select("doc_id", clean_densities(text_of()).alias("m"))
    texts = measured.join(good, "doc_id", "left_semi").select("m.*").filter("stretch is not null").checkpoint()
    usual, count = usual_densities(texts.filter(F.col("stretch") < len(LENGTHS)))

    expected = F.array(*[F.lit(float(u)) for u in usual])
    line = F.get(expected, F.col("stretch")) * (1 - F.col("along")) + F.get(expected, F.col("stretch") + 1) * F.col("along")
    below = F.col("density") - line
    ends = [F.min(F.when(share > 0.3, below)) for share in (1 - F.col("along"), F.col("along"))]
    least = np.full(len(usual), np.inf)
    chunks, chunk_least = 0, np.inf
    for i, first, second, n, chunk in texts.groupBy("stretch").agg(*ends, F.sum("chunks"), F.min("chunk_least")).collect():
        if i < len(LENGTHS):
            least[i : i + 2] = np.fmin(least[i : i + 2], np.array([first, second], float))
        chunks, chunk_least = chunks + n, min(chunk_least, np.inf if chunk is None else chunk)
    known = [i for i in range(len(LENGTHS)) if count[i] >= LEAST_TEXTS and np.isfinite(least[i])]
    lowest = [(float(LENGTHS[i]), float(usual[i] + least[i])) for i in known]
    return learn_limits(lowest, float(chunk_least) if chunks >= LEAST_TEXTS else None)


def compression(data: bytes, compressor, limits: LowerLimits = LowerLimits()) -> tuple[float | None, float, bool]:
    """Compressed share of the text, share of it in chunks outside their band, and the verdict."""
    if len(data) < BANDS[0][0]:
        return None, 0.0, True

    def chunk_fits(chunk: bytes) -> bool:
        size = len(compressor.compress(chunk))
        return CHUNK_BAND[0] <= size / CHUNK <= CHUNK_BAND[1] and density(chunk, size) >= limits.chunk

    size = len(compressor.compress(data))
    share = size / len(data)
    low, high = next((lo, hi) for start, lo, hi in reversed(BANDS) if len(data) >= start)
    # The last chunk may overlap the one before, so it counts only for the bytes that it adds.
    bad = sum(min(CHUNK, len(data) - i * CHUNK) for i, c in enumerate(chunks_of(data)) if not chunk_fits(c)) / len(data)
    return share, bad, low <= share <= high and density(data, size) >= limits.at(len(data)) and bad <= BAD_CHUNKS


def measure(text: str, compressor, limits: LowerLimits = LowerLimits()) -> tuple:
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_words(words),
        *compression(data, compressor, limits),
    )


def quality_measures(text: Column, limits: LowerLimits = LowerLimits()) -> Column:
    """The measures of each text as one struct column."""

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        names = [part.split()[0] for part in MEASURES.split(", ")]
        return pd.DataFrame([measure(t, compressor, limits) for t in texts], columns=names)

    # Not deterministic as far as the optimizer knows, or a filter would run it twice.
    return measures.asNondeterministic()(text)


def apply_quality_rules(docs: DataFrame, limits: LowerLimits = LowerLimits()) -> DataFrame:
    """Measures and verdict for every row: ``doc_id``, the measures, ``base_failed``, ``kept``.

    ``base_failed`` holds for texts of fewer than 50 words (so for null and empty ones) and
    for texts with more than half of their words in repeated three-word windows. The rest
    are kept if their compression lies within the bands and not under ``limits``. Repeated rows get the same verdict.
    """
    m = docs.select("doc_id", quality_measures(text_of(), limits).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return m.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("in_band"))


def keep_good_documents(docs: DataFrame, limits: LowerLimits = LowerLimits()) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns unchanged."""
    m = F.col("tillwise_measures")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    measured = docs.withColumn("tillwise_measures", quality_measures(text_of(), limits))
    return measured.filter(~failed & m["in_band"]).drop("tillwise_measures")
