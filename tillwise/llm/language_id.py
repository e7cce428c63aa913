"""Language identification by multinomial naive Bayes over hashed character n-grams.

Every run of one to four characters, in lower case, falls into one of ``BUCKETS`` buckets.
Training counts the buckets for each language over a bounded number of labelled documents,
in the tasks that hold them. The model is one row of log-probabilities per language, small
enough to travel with the task function. Texts are scored in batches: their n-grams form a
sparse matrix, whose product with the model is summed up text by text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import text_of

BUCKETS = 1 << 15
LONGEST_GRAM = 4
# Training reads about so many documents of each language, chosen by a hash of their ids.
SAMPLE = 5_000
# Bounds the model that each worker loads to 262 MB.
MAX_LANGUAGES = 2_000
SMOOTHING = 0.5
# Characters scored at once.
STRETCH = 1 << 20
UNKNOWN = "und"
MIX = np.uint32(0x9E3779B1)


def gram_buckets(text: str) -> np.ndarray:
    """The bucket of every n-gram of a text, with a space put before and after it."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    hashed, found = np.zeros(len(chars), np.uint32), []
    for n in range(1, min(LONGEST_GRAM, len(chars)) + 1):
        # Longer grams extend the shorter ones that start at the same place.
        hashed = (hashed[: len(chars) - n + 1] + chars[n - 1 :] + np.uint32(1)) * MIX
        hashed ^= hashed >> np.uint32(15)
        found.append(hashed)
    return (np.concatenate(found) * MIX >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32)


def pieces(text: str) -> list[str]:
    """A text cut into stretches, which overlap so that no n-gram is lost."""
    step = STRETCH - LONGEST_GRAM
    return [text[i : i + STRETCH] for i in range(0, max(1, len(text) - LONGEST_GRAM), step)]


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # languages x BUCKETS
    prior: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Joint log-probability of each text with each language: texts x languages."""
        total = np.tile(self.prior, (len(texts), 1))
        held, owners, size = [], [], 0
        for i, text in enumerate(texts):
            for piece in pieces(text):
                held.append(gram_buckets(piece))
                owners.append(i)
                size += len(held[-1])
                if size >= STRETCH:
                    self._add(total, held, owners)
                    held, owners, size = [], [], 0
        if held:
            self._add(total, held, owners)
        return total

    def _add(self, total: np.ndarray, held: list[np.ndarray], owners: list[int]) -> None:
        columns = np.concatenate(held)
        starts = np.cumsum([0] + [len(h) for h in held[:-1]])
        for language, row in enumerate(self.log_probs):
            np.add.at(total[:, language], owners, np.add.reduceat(row[columns], starts, dtype=np.float64))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its probability among all languages."""
        joint = self.scores(texts)
        best = joint.argmax(axis=1)
        share = np.exp(joint - joint[np.arange(len(joint)), best][:, None])
        return [self.languages[b] for b in best], 1 / share.sum(axis=1)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, never teaches the model."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """A model of the languages in ``lang``, or None if no document has one.

    Documents without a language, a letter or an id, and held-out ones, teach nothing. All
    documents of a language count where there are at most ``sample``; else each counts
    if a hash of its id falls below the share that gives about as many.
    """
    usable = docs.filter(F.col("lang").isNotNull() & ~is_held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not sizes:
        return None
    languages = sorted(sizes)

    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / float(1 << 32)
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / sizes[lang])])
    chosen = usable.filter(place < shares[F.col("lang")]).select("lang", "text")

    def count(batches):
        held: dict[str, np.ndarray] = {}
        for pdf in batches:
            for lang, text in zip(pdf["lang"], pdf["text"]):
                counts = held.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for piece in pieces(text):
                    counts += np.bincount(gram_buckets(piece), minlength=BUCKETS)
        for lang, counts in held.items():
            met = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": met, "n": counts[met]})

    counted = chosen.mapInPandas(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = np.full((len(languages), BUCKETS), SMOOTHING)
    row = {lang: i for i, lang in enumerate(languages)}
    for found in counted.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("c")).toLocalIterator():
        buckets, n = zip(*found["c"])
        counts[row[found["lang"]], list(buckets)] += n
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    prior = np.log(np.array([sizes[lang] for lang in languages], float) / sum(sizes.values()))
    return LanguageModel(languages, log_probs, prior)


def identify_languages(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    ``lang_pred`` is the likeliest language of the whole text and ``score`` its probability.
    Texts that are null or have no letter are ``und`` with score 0, and so are all texts if
    no document names its language. Repeated rows get equal answers.
    """
    model = train(docs, sample)
    parts = (model.languages, model.log_probs, model.prior) if model else None
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = [i for i, t in enumerate(texts) if shared.value and any(map(str.isalpha, t))]
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if known:
            found, scores[known] = LanguageModel(*shared.value).predict([texts.iloc[i] for i in known])
            for i, lang in zip(known, found):
                langs[i] = lang
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out")
    return docs.select("doc_id", held_out, predict.asNondeterministic()(text_of()).alias("p")).select("doc_id", "held_out", "p.*")
