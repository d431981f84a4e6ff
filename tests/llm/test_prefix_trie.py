import hashlib
import random

import pytest

from docketflow.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, score long"


def by_hand(conversations):
    """All nodes from lists of (role, text), one dictionary entry per prefix."""
    members = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}

    def totals(prefix):
        below = [totals(q) for q in children[prefix]]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        return (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))

    rows = set()
    for prefix, own in members.items():
        parent = members[prefix[:-1]][0] if prefix else None
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(prefix))
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((own[0], len(prefix), parent, len(own), len(children[prefix]), *totals(prefix), digest))
    return rows


def rows_of(conversations):
    return [(c, i, role, text, 7) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def result(frame):
    return {tuple(r) for r in frame.collect()}


def test_equals_a_trie_built_by_hand(spark, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 3)  # short blocks, so that conversations and id lists span several
    rng = random.Random(5)
    # Made-up turns from a tiny vocabulary, so that many conversations start alike.
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "é", "yes"])) for _ in range(rng.randrange(7))] for c in range(60)}
    conversations |= {c: [("u", "same"), ("a", "copy"), ("u", "bye")] for c in range(100, 130)}
    conversations[-7] = [("u", str(i // 2)) for i in range(40)]
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows_of(conversations), TURNS).repartition(5)
    assert result(trie.prefix_trie(turns, every)) == by_hand(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 0), (1, 5, "u", "x", 0), (1, 5, "u", "x", 0), (None, 1, "u", "lost", 0), (2, 0, "", "", 0)]
    expected = by_hand({1: [("", ""), ("u", "x"), ("u", "x")], 2: [("", "")]})
    assert result(trie.prefix_trie(spark.createDataFrame(rows, TURNS))) == expected


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("copies", [1, 50])
def test_a_long_chain_takes_few_rounds(spark, copies):
    turns = [("u", "again")] * 130
    found = result(trie.prefix_trie(spark.createDataFrame(rows_of({c: turns for c in range(copies)}), TURNS)))
    assert {(r[1], r[5], r[6]) for r in found} == {(d, 1, (131 - max(d, 1)) * (copies - 1) * 5) for d in range(131)}
