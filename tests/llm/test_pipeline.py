"""The whole pipeline on built documents and on odd ones."""

from corpus_pipeline import STAGES, run
from tests.llm.corpora import documents, odd_rows, words


def test_stages_keep_the_columns_and_act(spark, scratch):
    good = [(i, words(200, i), "abc"[i % 3]) for i in range(200, 260)]
    rows = good + [(300, words(200, 205)), (301, words(199, 205)), (302, "too short"), *odd_rows()]
    docs = documents(spark, rows)
    docs.write.parquet(scratch + "/t/documents.parquet")
    kept = docs
    for name, stage in STAGES[:-1]:
        kept = stage(spark, kept, scratch + "/t")
        assert kept.columns == docs.columns
        if name == "near duplicates":
            ids = {r["doc_id"] for r in kept.collect()}
            assert ids >= set(range(200, 260)) and not ids & {300, 301, 302}
    result = run(spark, scratch + "/t")
    assert result.count() > 20
    assert result.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0


def test_empty_table(spark, scratch):
    documents(spark, []).write.parquet(scratch + "/t/documents.parquet")
    assert run(spark, scratch + "/t").count() == 0
