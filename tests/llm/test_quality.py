import random

import numpy as np
from pyspark.sql import functions as F

from docketflow.llm import quality as q


def made(n, seed):
    """Made-up texts: poor ones end every word in a mark, or repeat a word over and over."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = [f"{rng.choice(['ban', 'lor', 'tis'])}{rng.choice('aeiou')}{rng.randint(0, 99)}" for _ in range(rng.randint(8, 150))]
        poor = i % 4 == 0
        if poor:
            words = [w + "$$" for w in words] if i % 8 else words[:3] + [f"new{i}"] * 30
        rows.append((i, " ".join(words), int(not poor)))
    return rows


def test_held_out_accuracy(make_docs, spark):
    learnt, fresh = made(600, 1), made(300, 2)
    labels = spark.createDataFrame([(i, y) for i, _, y in learnt] + [(1, None), (1, 1), (7777, 1)], "doc_id long, quality int")
    model = q.train(make_docs([(i, text) for i, text, _ in learnt]), labels)
    odd = [(900, None), (901, ""), (902, "novel " * 400_000), (902, "novel " * 400_000), (903, "x" * 3_000_000), (None, "bana1 tiso7")]
    docs = make_docs([(i, text) for i, text, _ in fresh] + odd).withColumn("score", F.lit("own"))
    rows = docs.select("doc_id", q.quality(model)(F.col("text")).alias("s")).collect()
    scores = {r.doc_id: r.s for r in rows}
    assert len(rows) == len(fresh) + len(odd) and all(0 <= r.s <= 1 for r in rows)
    assert sum((scores[i] >= 0.5) == bool(y) for i, _, y in fresh) >= 0.97 * len(fresh)
    assert scores[900] == scores[901] and scores[902] < 0.5


def test_chunks_make_no_difference_to_runs_and_words(monkeypatch):
    text = " ".join(f"word{i}" for i in range(500))
    whole = q._described(text)
    monkeypatch.setattr(q, "CHUNK_BYTES", 700)
    hit, share = q._described(text)
    assert len(set(whole[0]) ^ set(hit)) <= 12 and np.isclose(share.sum(), 1)  # only pairs across a cut differ


def test_nothing_to_learn(make_docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = q.train(make_docs([]), none)
    assert model.score("anything") == 0.5 and make_docs([]).select(q.quality(model)(F.col("text"))).count() == 0
    one = q.fit([q._described("fine")], [1])
    assert one.score(None) > 0.9
