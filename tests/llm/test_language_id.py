"""Languages are told apart on documents that the model hasn't seen. All languages are invented."""

import random
import zlib

import pytest

from tests.llm.corpora import documents, odd_rows
from tillwise.llm import language_id

SYLLABLES = {"xa": ["ka", "ti", "mo", "ru"], "xb": ["ék", "il", "or", "um"], "xc": ["ка", "ти", "мо", "ру"]}


def text(lang: str, n: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def labelled(spark, n: int, noise: float = 0.0):
    rng = random.Random(3)
    rows = [(i, lang, text(lang, rng.randint(3, 60), rng)) for i in range(n) for lang in [rng.choice(list(SYLLABLES))]]
    truth = {i: lang for i, lang, _ in rows}
    told = [(i, rng.choice(list(SYLLABLES)) if rng.random() < noise else lang, t, "s", 0) for i, lang, t in rows]
    return truth, spark.createDataFrame(told, "doc_id bigint, lang string, text string, source string, score int")


@pytest.mark.parametrize("sample", [5000, 20])
def test_held_out_accuracy(spark, sample):
    truth, docs = labelled(spark, 400, noise=0.1)
    found = language_id.identify_languages(docs, sample).collect()
    assert len(found) == 400 and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    held_out = [r for r in found if r["held_out"]]
    assert len(held_out) > 50
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_labels_of_held_out_documents_teach_nothing(spark):
    _, docs = labelled(spark, 200)
    held_out = language_id.is_held_out(docs["doc_id"])
    relabelled = docs.withColumn("lang", language_id.F.when(held_out, "zz").otherwise(docs["lang"]))
    assert sorted(language_id.identify_languages(docs).collect()) == sorted(language_id.identify_languages(relabelled).collect())


def test_odd_rows(spark):
    docs = documents(spark, odd_rows() + [(99, "12 34 + 5"), (100, "²½")])
    found = language_id.identify_languages(docs).collect()
    assert len(found) == len(odd_rows()) + 2
    unknown = {r["doc_id"] for r in found if r["lang_pred"] == "und"}
    assert {1, 2, 3, 99, 100} <= unknown and not unknown & {4, 5, 6, 7, 8, 9, 11}
    assert {r["score"] for r in found if r["lang_pred"] == "und"} == {0.0}
    assert len({tuple(r) for r in found if r["doc_id"] == 5}) == 1


def test_no_languages_and_no_rows(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    unnamed = docs.withColumn("lang", language_id.F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language_id.identify_languages(unnamed).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length", [0, 1, 100, 101, 550])
def test_long_texts_are_read_to_the_end(monkeypatch, length):
    monkeypatch.setattr(language_id, "STRETCH", 100)
    long = "".join(map(chr, range(200, 200 + length)))
    found = {p[i : i + 4] for p in language_id.pieces(long) for i in range(len(p) - 3)}
    assert found == {long[i : i + 4] for i in range(length - 3)}
