"""The corpus operators applied to whole tables. Each function takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import exact_dedup, language_id, line_dedup, mixing, near_duplicates, packing, quality_classifier, quality_rules
from tillwise.llm import secret_scan, token_counts, url_rules
from tillwise.llm.common import read_corpus
from tillwise.session import path_exists


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality for every document, learned from the labels table."""
    docs, labels = read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels")
    return quality_classifier.score_documents(docs, labels)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 2,048 tokens as possible."""
    return packing.pack_documents(read_corpus(spark, tables_dir))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(read_corpus(spark, tables_dir))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, and the places of all that were found."""
    found = secret_scan.find_secrets(read_corpus(spark, tables_dir))
    base = F.filter("secrets", lambda s: s["kind"] != "learned")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[count(k) for k in ("assign", "access", "hex")],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is blocked. ``rule`` names the site rule, ``word`` the word rule that decided."""
    judged = url_rules.judge_urls(read_corpus(spark, tables_dir, "pages").select("page_id", "url"))
    by_site = F.col("rule").isin([r.name for r in url_rules.SITE_RULES])
    return judged.select(
        "page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict", F.when(~by_site, F.col("rule")).alias("word")
    )


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document because newer documents repeat them, and a hash of what stays."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    expected = docs.select(F.sum(breaks + 1)).first()[0] or 0
    index = line_dedup.insert_documents(line_dedup.empty_index(spark, int(expected)), docs)
    cleaned = line_dedup.clean_documents(index, docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus remixed so that a source's share follows the square root of its size, shuffled."""
    return mixing.mix_sources(read_corpus(spark, tables_dir))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_dedup.find_copies(read_corpus(spark, tables_dir))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its near-duplicate class and the number of documents similar to it."""
    return near_duplicates.link_documents(read_corpus(spark, tables_dir))


def learned_limits(spark: SparkSession, tables_dir: str, docs: DataFrame) -> quality_rules.LowerLimits:
    """Compression limits learned from the labels table; wide fixed ones where there is no such table."""
    if not path_exists(spark, f"{tables_dir.rstrip('/')}/labels.parquet"):
        return quality_rules.LowerLimits()
    return quality_rules.limits_from_labels(docs, read_corpus(spark, tables_dir, "labels"))


def check_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, repetition, compression and the verdict for every document."""
    docs = read_corpus(spark, tables_dir)
    return quality_rules.apply_quality_rules(docs, learned_limits(spark, tables_dir, docs))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that name theirs."""
    return language_id.identify_languages(read_corpus(spark, tables_dir))
