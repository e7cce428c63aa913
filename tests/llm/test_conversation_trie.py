"""The conversation trie against a plain one. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tillwise.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth string, shard double, path int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below, n = children[node], len(members[node])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((n - 1) * len(node[-1][1].encode().split()) if node else 0)
        ends = ",".join(str(c) for c in members[node] if tuple(conversations[c]) == node)
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((len(node), members[node][0], parent, n, len(below), leaves[node], saved[node], digest))
    return rows


def built(spark, rows: list[tuple], known: list[int] | None = None, **options) -> set[tuple]:
    turns = spark.createDataFrame([(*r, "x", "y", 1.0, 2) for r in rows], SCHEMA)
    named = None if known is None else spark.createDataFrame([(k,) for k in known], "conv_id bigint")
    found = [tuple(r) for r in trie.describe_trie(trie.build_trie(turns, named, **options)).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_a_plain_trie_with_common_openings_and_copies(spark, monkeypatch):
    # Short lists, so that the members of the most common conversation fill several rows.
    monkeypatch.setattr(trie, "IDS_PER_ROW", 7)
    rng = random.Random(4)
    texts = ["hello there", "hello", "", "a b  c\nd", "é 漢字"]
    conversations = {c: [("user", rng.choice(texts)) for _ in range(rng.randint(0, 5))] for c in range(300)}
    conversations |= {c: [("user", "hi"), ("bot", "what now")] for c in range(300, 500)}
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert built(spark, rows, list(conversations), turns_per_shard=40) == plain_trie(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [
        (1, 2, "bot", None), (1, None, None, "first"), (1, 1, "user", "second"),
        (2, 5, "", "first"), (2, 7, "user", "second"), (2, 9, "bot", ""),
        (3, 1, "user", "twice"), (3, 1, "user", "twice"),
        (4, 1, "b", "x"), (4, 1, "a", "y"), (None, 1, "user", "nobody's"),
    ]
    expected = {
        1: [("", "first"), ("user", "second"), ("bot", "")], 2: [("", "first"), ("user", "second"), ("bot", "")],
        3: [("user", "twice"), ("user", "twice")], 4: [("a", "y"), ("b", "x")],
    }
    assert built(spark, rows) == plain_trie(expected)


def test_conversations_without_turns(spark):
    assert built(spark, []) == set()
    assert built(spark, [], [7, 3]) == plain_trie({3: [], 7: []})


def test_slots_are_minimal_and_refuse_strangers():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    table = trie.SlotTable(keys[:3000])
    assert sorted(table.slots(keys[:3000])) == list(range(3000))
    assert (table.slots(keys[3000:]) == -1).all()


@pytest.mark.parametrize("text,n", [("a\x1cb", 1), ("a b c", 2), ("\t a\x0bb\r\n", 2), ("", 0)])
def test_words_are_parted_by_ascii_white_space(spark, text, n):
    turns = spark.createDataFrame([(1, 1, "user", text)], "conv_id bigint, turn bigint, role string, text string")
    assert trie.turn_paths(turns).first()["words"] == [n]
