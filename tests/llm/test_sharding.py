import random
import zlib
from collections import defaultdict

from docketflow.llm.sharding import kd_shards


def check(rows, placed, shards):
    texts = dict(rows)
    by_shard = defaultdict(list)
    for row in placed:
        text = (texts[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32) == (len(text) + 16, zlib.crc32(text))
        by_shard[row.shard].append(row)
    assert set(by_shard) <= set(range(shards)) and len(placed) == len(rows)
    for members in by_shard.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    return {s: sum(r["size"] for r in members) for s, members in by_shard.items()}


def test_shards_are_even_despite_copies(make_docs):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randint(0, 400)) for i in range(3000)] + [(5000 + i, "copied text") for i in range(2000)]
    sizes = check(rows, kd_shards(make_docs(rows), 7).collect(), 7)
    mean = sum(sizes.values()) / 7
    assert len(sizes) == 7 and all(abs(s - mean) < 0.03 * mean for s in sizes.values())


def test_small_tables_with_long_documents_are_even(make_docs):
    rng = random.Random(3)
    rows = [(i, "x" * min(30_000, int(200 * rng.paretovariate(1)))) for i in range(3000)]
    sizes = check(rows, kd_shards(make_docs(rows), 40).collect(), 40)
    mean = sum(sizes.values()) / 40
    assert len(sizes) == 40 and all(abs(s - mean) < 0.02 * mean for s in sizes.values())


def test_like_metadata_stays_together(make_docs):
    rows = [(i, "x" * 100) for i in range(300)]
    placed = {r.doc_id: r.shard for r in kd_shards(make_docs(rows), 3).collect()}
    sources_of = defaultdict(set)
    for doc_id, shard in placed.items():
        sources_of[shard].add(doc_id % 3)
    assert sum(map(len, sources_of.values())) <= 5


def test_few_odd_rows(make_docs, spark):
    rows = [(1, None), (2, ""), (3, "long " * 40_000)]
    check(rows, kd_shards(make_docs(rows), 40).collect(), 40)
    assert kd_shards(make_docs([]), 40).count() == 0
    repeated = kd_shards(make_docs([(1, "a")] * 80 + [(None, None)]), 4).collect()
    assert len(repeated) == 81 and len({r.shard for r in repeated}) == 4
    bare = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert kd_shards(bare, 2).count() == 1
