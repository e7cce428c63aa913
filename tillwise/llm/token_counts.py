"""Token counts of whole texts without shuffling a single word.

Two tiers answer almost every word in the map task. The first is a broadcast hash table of
frequent words with their token counts. The second is a cache in each Python worker for the
words that the table lacks, encoded when first met.

The frequent words come from the tokenizer's own vocabulary: byte-pair merges give a whole
word a token of its own exactly when it is frequent. So no pass over the texts is needed to
find them, and the table's size depends on the vocabulary alone (about 2 MB for 50,000
tokens). It only saves time: the counts are exact whatever it holds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import text_of, worker_cache
from tillwise.llm.encoder import Encoder, read_tokenizer, worker_encoder

# A worker's cache holds this many words before it starts afresh.
HELD_WORDS = 400_000
# Longer words are rarely met twice, and would make the cache large.
LONGEST = 40


def _counter(content: str, table: dict[str, int]):
    """A function from text to token count, for use inside one worker."""
    encoder = worker_encoder(content)
    cache: dict[str, int] = worker_cache(("word lengths", hash(content)), dict)

    def count(text: str) -> int:
        words = encoder.words(text)
        if words is None:
            return len(encoder.ids(text))
        total = len(encoder.ids(words[0]))
        for word, n in zip(words[1:], map(table.get, words[1:])):
            if n is None:
                n = cache.get(word)
                if n is None:
                    if len(cache) >= HELD_WORDS:
                        cache.clear()
                    n = len(encoder.ids(" " + word))
                    if len(word) <= LONGEST:
                        cache[word] = n
            total += n
        return total

    return count


def count_tokens(docs: DataFrame, limit: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``n_tokens`` is what the tokenizers library gives for the whole text, without added
    special tokens; special strings inside a text count as it counts them. Null and empty
    texts have no tokens. Repeated rows are counted one by one, and other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    content = read_tokenizer(tokenizer)
    encoder = Encoder(content)
    shared = context.broadcast((content, {w: len(encoder.ids(" " + w)) for w in encoder.frequent_words()}))

    @F.pandas_udf("bigint")
    def n_tokens(texts: pd.Series) -> pd.Series:
        count = _counter(*shared.value)
        return pd.Series([count(t) for t in texts], dtype="int64")

    counted = docs.select(
        "doc_id", F.octet_length(text_of()).cast("bigint").alias("n_bytes"), n_tokens(text_of()).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
