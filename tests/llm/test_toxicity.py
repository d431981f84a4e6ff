import random

from pyspark.sql import functions as F

from docketflow.llm.toxicity import BUCKETS, _counts, _examples, fit, toxicity, train, without_toxic

# Insults and labels made up for the test.
INSULTS = ["grobling", "groblings", "vilewort", "snotface"]


def made(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"word{rng.randint(0, 300)}" for _ in range(rng.randint(5, 200))] + ["the", "and"]
        toxic = i % 4 == 0
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice([".", "", "!"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(make_docs, spark):
    learnt, fresh = made(600, 1), made(300, 2)
    labels = spark.createDataFrame([(i, t) for i, _, t in learnt] + [(1, None), (0, 1), (7777, 1)], "doc_id long, toxic int")
    net = train(make_docs([(i, text) for i, text, _ in learnt]), labels)
    odd = [(900, None), (901, ""), (902, "word1 " * 40_000), (902, "word1 " * 40_000), (None, "the word")]
    docs = make_docs([(i, text) for i, text, _ in fresh] + odd).withColumn("score", F.lit("own"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity(net)(F.col("text")).alias("s")).collect()}
    right = sum((scores[i] >= 0.7) == bool(t) for i, _, t in fresh)
    assert right >= 0.97 * len(fresh) and all(0 <= s <= 1 for s in scores.values())
    assert max(scores[i] for i in (900, 901, 902, None)) < 0.7
    kept = without_toxic(docs, net)
    assert kept.schema == docs.schema and kept.where("doc_id = 902").count() == 2


def test_nothing_to_learn_rejects_nothing(make_docs, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert without_toxic(make_docs([(1, "a"), (2, None)]), train(make_docs([]), none)).count() == 2
    assert fit([], []).score("anything") < 0.01


def test_every_labelled_text_counts(make_docs, spark):
    rows = [(i, "same " + INSULTS[0] * (i % 2)) for i in range(9000)]
    labels = spark.range(9000).selectExpr("id doc_id", "cast(id % 2 as int) toxic")
    examples = _examples(make_docs(rows), labels)
    fitted = examples.where("fitted").count()
    assert examples.count() == 9000 and fitted > 7000
    assert _counts(examples)[:BUCKETS].sum(axis=1).max() == fitted
