import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docketflow.llm.components import components
from docketflow.llm.near_copies import near_copy_groups, rare_tokens, token_sets, without_near_copies


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[:k]:
            common = len(sets[a] & sets[b])
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def changed(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randint(0, 10**6)}"
    return words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary, common = [f"w{i}" for i in range(3000)], [f"c{i}" for i in range(60)]
    made, i = [], 0
    for _ in range(60):
        base = rng.choices(vocabulary, k=rng.randint(3, 150))
        for _ in range(rng.randint(1, 6)):
            base = changed(rng, base, rng.randint(0, 3))
            made.append((i := i + 1, rng.choice([" ", "\n", "  "]).join(base)))
    base = rng.choices(vocabulary, k=100)
    made += [(i := i + 1, " ".join(changed(rng, base, rng.randint(0, 4)))) for _ in range(400)]
    made += [(i := i + 1, " ".join(common + rng.choices(vocabulary, k=rng.randint(0, 60)))) for _ in range(150)]
    made += [(i := i + 1, "copied word for word WORD") for _ in range(40)]
    return made + [(9000, None), (9001, ""), (9002, " \t"), (9003, "One"), (9004, "one"), (9005, "long text " * 30_000)]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_components_equal_brute_force(make_docs, rows, words, percent):
    found = near_copy_groups(make_docs(rows, 5), words, percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, words, percent)


def test_one_of_each_group_stays(make_docs, rows):
    docs = make_docs(rows).withColumns({"component": F.lit(1), "text_key": F.lit("own"), "copied": F.lit(2)})
    kept = without_near_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in brute_force(rows, 5, 80).values()})


def test_repeated_rows_null_ids_and_empty_table(make_docs):
    assert near_copy_groups(make_docs([])).count() == 0
    docs = make_docs([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c"), (None, "")])
    found = near_copy_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1)]
    assert sorted((r.doc_id or 0, r.text) for r in without_near_copies(docs).collect()) == [(0, ""), (0, "c"), (1, "a b")]


def test_copies_bring_their_tokens_once(make_docs):
    docs = make_docs([(i, "one two three four five six seven") for i in range(50)] + [(99, "")])
    tokens = rare_tokens(token_sets(docs, 5, 80), 80)
    assert 0 < tokens.count() == tokens.select("token").distinct().count()


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000 + i, 999) for i in range(200)] + [(5, 5)]
    found = defaultdict(set)
    for r in components(spark.createDataFrame(links, "a long, b long")).collect():
        found[r.component].add(r.node)
    assert {k: len(v) for k, v in found.items()} == {0: 301, 999: 201}
