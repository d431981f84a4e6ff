import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docketflow.llm import exact_copies
from docketflow.llm.exact_copies import copy_groups, without_copies


def strip(text):
    return re.sub(r"[\x20\x09-\x0d]", "", text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[strip(text)].append((-len(text or ""), doc_id is None, doc_id))
    return {t: (min(g)[2], len(g)) for t, g in groups.items()}


def odd_rows():
    rng = random.Random(3)
    words = ["a", "b ", "ç\n", "漢", " x", " "]
    rows = [(i, "".join(rng.choices(words, k=rng.randint(0, 4)))) for i in range(400)]
    rows += [(1000 + i, "one  very common\tline") for i in range(300)]
    return rows + [(2000, None), (2001, ""), (2002, " \r\n"), (2003, "long " * 50_000)]


@pytest.mark.parametrize("block_bits", [exact_copies.BLOCK_BITS, 1])
def test_groups_equal_brute_force(make_docs, monkeypatch, block_bits):
    monkeypatch.setattr(exact_copies, "BLOCK_BITS", block_bits)  # one bit a block: most unique texts look repeated
    monkeypatch.setattr(exact_copies, "MOST_BLOCKS", exact_copies.MOST_BLOCKS if block_bits > 1 else 64)
    rows = odd_rows()
    groups, texts = expected(rows), dict(rows)
    found = copy_groups(make_docs(rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        normal = strip(texts[row.doc_id])
        assert (row.keep_id, row.group_size) == groups[normal]
        assert row.kept == (row.doc_id == row.keep_id)
        assert row.text_sha256 == hashlib.sha256(normal.encode()).hexdigest()


def test_repeated_rows_and_null_ids_keep_one_row(make_docs):
    rows = [(1, "same"), (1, "same"), (None, "same"), (None, "alone"), (5, "x")]
    found = copy_groups(make_docs(rows)).collect()
    assert sorted((r.keep_id, r.group_size, r.kept) for r in found if r.text_sha256 == hashlib.sha256(b"same").hexdigest()) == [
        (1, 3, False), (1, 3, False), (1, 3, True)
    ]
    assert [(r.keep_id, r.kept) for r in found if r.group_size == 1 and r.doc_id is None] == [(None, True)]


def test_survivors_keep_their_columns(make_docs):
    rows = odd_rows()
    docs = make_docs(rows).withColumns({"key": F.lit(7), "block": F.lit("b"), "place": F.col("doc_id")})
    kept = without_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(keep for keep, _ in expected(rows).values())


def test_empty_table(make_docs):
    assert copy_groups(make_docs([])).count() == 0
    assert without_copies(make_docs([])).count() == 0
