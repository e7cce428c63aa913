"""Operators that compare or place documents, against plain restatements."""

import hashlib
import math
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, odd_rows, words
from tillwise.llm import exact_dedup, line_dedup, mixing, near_duplicates, packing
from tillwise.llm.encoder import Encoder, read_tokenizer


def ident(row_id):
    return (row_id is None, row_id or 0)


@pytest.mark.parametrize("slots", [exact_dedup.MAX_SLOTS, exact_dedup.MIN_SLOTS])
def test_exact_copies(spark, slots):
    rows = odd_rows() + [(100 + i, "copy \t of\x0b this ") for i in range(50)] + [(30, "copy of this ")]
    result = exact_dedup.find_copies(documents(spark, rows), slots).collect()
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = []
    for text, ids in groups.items():
        first = min(ids, key=ident)
        for n, i in enumerate(sorted(ids, key=ident)):
            want.append((i, first, len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(str, map(tuple, result))) == sorted(map(str, want))


def test_drop_copies_keeps_one_row_of_each_text(spark):
    rows = odd_rows() + [(100 + i, "copy  of this") for i in range(50)]
    docs = documents(spark, rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in kept.collect()]
    assert sorted(texts) == sorted({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t, *_ in rows})
    assert [r["doc_id"] for r in kept.filter("text like 'copy%'").collect()] == [100]
    assert exact_dedup.drop_copies(documents(spark, [])).count() == 0


def plain_lines(rows, min_docs=3):
    def key(line):
        key = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in key)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < min_docs or i == max(holders[key(x)])]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(map(str, out))


def line_rows():
    menu, short, accents = "  Home About Contact us\t", "Nineteen characters", "é" * 19 + "Ä"
    rows = [(i, f"{words(9, i)}\n{menu if i % 2 else menu.upper().strip()}\n{short}\n{accents}\n") for i in range(6)]
    return rows + [(6, menu + "\n" + menu), (7, None), (8, ""), (None, menu), (3, rows[3][1])]


def test_line_dedup_and_its_reversal(spark, scratch):
    rows = line_rows()
    docs = documents(spark, rows)
    index = line_dedup.insert_documents(line_dedup.empty_index(spark, 100), docs.filter("doc_id < 4"))
    index = line_dedup.insert_documents(index, docs.filter("doc_id >= 3"))
    assert sorted(str(tuple(r)) for r in line_dedup.clean_documents(index, docs).collect()) == plain_lines(rows)

    line_dedup.save_index(index, scratch + "/index")
    index = line_dedup.load_index(spark, scratch + "/index")
    gone = spark.createDataFrame([(0,), (1,), (5,), (6,)], "doc_id bigint")
    index = line_dedup.delete_documents(index, gone)
    left = [r for r in rows if r[0] not in (0, 1, 5, 6)]
    cleaned = line_dedup.clean_documents(index, documents(spark, left))
    assert sorted(str(tuple(r)) for r in cleaned.collect()) == plain_lines(left)

    index = line_dedup.delete_documents(index, spark.createDataFrame([(2,)], "doc_id bigint"))
    left = [r for r in left if r[0] != 2]
    cleaned = line_dedup.clean_documents(index, documents(spark, left))
    assert cleaned.agg({"n_dropped": "sum"}).first()[0] == 0


def test_index_without_repeated_lines_keeps_its_shards(spark, scratch):
    index = line_dedup.empty_index(spark, 5 * line_dedup.SHARD_LINES)
    line_dedup.save_index(index, f"{scratch}/index")
    assert line_dedup.load_index(spark, f"{scratch}/index").shards == index.shards == 5


def test_line_dedup_of_nothing(spark):
    docs = documents(spark, [])
    index = line_dedup.insert_documents(line_dedup.empty_index(spark, 0), docs)
    assert line_dedup.clean_documents(index, docs).count() == 0


def test_cuckoo_filter_forgets_what_is_removed():
    values = np.random.default_rng(2).integers(0, 1 << 63, 3000).astype(np.uint64)
    cuckoo = line_dedup.CuckooFilter(1024)
    assert cuckoo.add(values[:2500]) and cuckoo.has(values[:2500]).all()
    assert cuckoo.has(values[2500:]).mean() < 0.01
    cuckoo.remove(values[:1000])
    assert cuckoo.has(values[1000:2500]).all() and cuckoo.has(values[:1000]).mean() < 0.01
    assert not line_dedup.CuckooFilter(64).add(values)


def test_mix_meets_the_weights(spark):
    rows = [(i, words(20, i % 50), "big" if i % 10 else "small") for i in range(4000)]
    docs = documents(spark, rows)
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1})
    assert mixed.columns == docs.columns + ["copy", "repetition_rate"]
    share = {r["source"]: r["n"] for r in mixed.groupBy("source").agg({"text": "count"}).withColumnRenamed("count(text)", "n").collect()}
    assert abs(share["small"] / sum(share.values()) - 0.5) < 0.04
    assert abs(sum(share.values()) / 4000 - 1) < 0.08
    counts = [r["count"] for r in mixed.filter("source = 'small'").groupBy("doc_id").count().collect()]
    rate = mixed.filter("source = 'small'").first()["repetition_rate"]
    assert abs(1 - len(counts) / 400 - np.exp(-rate)) < 0.03  # documents left out, as Poisson has it
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs, {"big": 1, "small": 1}).collect()))


def test_mix_of_odd_rows(spark):
    docs = documents(spark, odd_rows())
    assert set(mixing.mix_sources(docs, size=20.0).select("source").distinct().toPandas()["source"]) == {"a", None}
    assert mixing.mix_sources(documents(spark, [])).count() == 0
    assert mixing.mix_sources(documents(spark, [(1, None), (2, "")])).count() == 0


def test_poisson_counts():
    uniform = (np.arange(100_000) + 0.5) / 100_000
    for rate in (0.3, 4.0, 900.0, 3e7):
        counts = mixing.poisson_counts(rate, uniform)
        assert abs(counts.mean() / rate - 1) < 0.01 and abs(counts.var() / rate - 1) < 0.02
    for rate in (0.3, 4.0):
        chances = np.cumsum([math.exp(-rate) * rate**k / math.factorial(k) for k in range(40)])
        assert (mixing.poisson_counts(rate, uniform) == np.searchsorted(chances, uniform, side="right")).all()
    assert mixing.poisson_counts(0.0, uniform).sum() == 0


def test_a_tiny_source_with_a_huge_rate(spark):
    docs = documents(spark, [(i, words(200, i), "big") for i in range(200)] + [(900, "x", "tiny"), (None, "y", "tiny")])
    mixed = mixing.mix_sources(docs, {"big": 1, "tiny": 1})
    tiny = mixed.filter("source = 'tiny'").groupBy("text").agg(F.count("*").alias("n"), F.countDistinct("copy").alias("copies"), F.max("copy").alias("last"))
    rate = mixed.filter("source = 'tiny'").first()["repetition_rate"]
    assert rate > 50_000
    for row in tiny.collect():
        assert row["n"] == row["copies"] == row["last"] and abs(row["n"] / rate - 1) < 0.05
    assert tiny.count() == 2


def test_packing_places_every_token_once(spark):
    rows = odd_rows() + [(200 + i, words(10 + 7 * i % 900, i)) for i in range(120)]
    encoder = Encoder(read_tokenizer())
    want = defaultdict(list)
    for i, text, *_ in rows:
        want[i].append(encoder.ids(text or "") + [0])
    pieces = packing.pack_documents(documents(spark, rows)).collect()
    full = sum(len(ids) for many in want.values() for ids in many)
    assert sum(p["length"] for p in pieces) == full
    for i, many in want.items():
        got = sorted((p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in pieces if p["doc_id"] == i)
        expected = []
        for ids in many:
            first = (len(ids) - 1) % 2048 + 1
            cuts = [0, *range(first, len(ids) + 1, 2048)]
            expected += [(n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        assert got == sorted(expected)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-full // 2048) + 1
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_plan_is_close_to_the_bound():
    rng = np.random.default_rng(3)
    lengths, n = np.unique(np.minimum(rng.lognormal(6, 1, 200_000).astype(int) + 1, 2048), return_counts=True)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), n.tolist())))
    assert plan.sequences <= (lengths @ n) / 2048 * 1.001 + 1


def variants(seed, n, changes):
    """Texts that differ from one text in a few words each."""
    base = words(150, seed).split()
    out = []
    for i in range(n):
        changed = base[:]
        for k in range(changes):
            changed[(17 * i + 61 * k) % 150] = f"w{seed}x{i}x{k}"
        out.append(" ".join(changed))
    return out


def plain_links(rows, threshold=0.8):
    def grams(text):
        w = (text or "").encode().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(t) for _, t, *_ in rows]
    links, root = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and both >= threshold * (len(sets[i]) + len(sets[j]) - both):
                links[i] += 1
                links[j] += 1
                a, b = root[i], root[j]
                root = [a if r == b else r for r in root]
    ids = [r[0] for r in rows]
    first = {c: min((i for i, r in zip(ids, root) if r == c and i is not None), default=None) for c in root}
    return sorted((ids[k], first[root[k]], links[k], root.count(root[k])) for k in range(len(rows)) if ids[k] is not None)


def test_near_duplicates_with_a_repeated_id(spark):
    texts = variants(4, 6, 1)
    rows = [(1, words(80, 5)), (1, texts[0]), (1, words(80, 6))] + [(2 + i, t) for i, t in enumerate(texts[1:])]
    result = near_duplicates.link_documents(documents(spark, rows)).collect()
    assert sorted(tuple(r) for r in result) == plain_links(rows)


def test_links_at_the_threshold_of_very_long_texts():
    common = np.arange(80_000, dtype=np.uint64)
    grams = [np.append(common, np.arange(a, b, dtype=np.uint64)) for a, b in ((90_000, 100_000), (100_000, 110_000), (110_000, 120_001))]
    nodes, copies = np.arange(3), np.ones(3, np.int64)
    links, _ = near_duplicates.verify_blocks(nodes, copies, nodes, nodes, grams, 0.8)
    assert links.tolist() == [1, 1, 0]


@pytest.mark.parametrize("block", [1024, 8])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block)
    texts = variants(1, 40, 1) + variants(2, 5, 2) + [words(90, 3)] * 30 + [words(150, i) for i in range(50, 70)]
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [r for r in odd_rows() if r[0]]
    docs = documents(spark, rows)
    result = near_duplicates.link_documents(docs).collect()
    assert sorted(tuple(r) for r in result) == plain_links(rows)


def test_one_document_of_each_class_stays(spark):
    rows = [(i, t) for i, t in enumerate(variants(1, 20, 1) + [words(90, 9)])] + [(50, None), (51, None), (None, "a b c")]
    docs = documents(spark, rows)
    kept = near_duplicates.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 20, 50, 51, None}
    assert near_duplicates.keep_one_of_each_class(documents(spark, [])).count() == 0


def test_each_text_keeps_one_version_where_ids_repeat(spark):
    one, two = variants(3, 2, 1), variants(4, 2, 1)
    docs = documents(spark, [(10, one[0]), (20, one[1]), (10, two[0]), (5, two[1])])
    kept = near_duplicates.keep_one_of_each_class(docs).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(10, one[0]), (5, two[1])])


def test_rows_without_ids_are_linked(spark):
    texts = variants(5, 3, 1)
    docs = documents(spark, [(None, t) for t in texts] + [(None, None)])
    linked = near_duplicates.link_documents(docs).collect()
    assert sorted(tuple(r) for r in linked) == [(None, None, 0, 1)] + [(None, None, 2, 3)] * 3
    assert near_duplicates.keep_one_of_each_class(docs).count() == 2


def test_bands_reach_the_recall():
    bands = near_duplicates.bands_for(0.995)
    assert 1 - (1 - 0.8**near_duplicates.ROWS) ** bands >= 0.995
