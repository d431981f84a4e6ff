import random
from itertools import combinations

from pyspark.sql import functions as F

from docketflow.llm.decontamination import MASKS, SPAN, _seeds, contaminated, without_leaks

WORDS = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 40


def made(rng, n):
    return rng.choices(WORDS, k=n)


def test_passages_with_replaced_words_are_found(make_docs, spark):
    rng = random.Random(2)
    items = {i: made(rng, rng.randint(15, 60)) for i in range(30)}
    rows, leaks = [], set()
    for i in range(200):
        text = made(rng, rng.randint(0, 300))
        if i % 2:
            passage = list(items[i % 30])
            for at in range(4, len(passage), 9):
                passage[at] = "changed"
            text[len(text) // 2 : len(text) // 2] = passage
            leaks.add((i, i % 30))
        rows.append((i, ", ".join(text).upper() if i % 3 else "\n".join(text)))
    rows += [(900, None), (901, ""), (902, " ".join(items[3][:9])), (903, "word " * 30_000 + " ".join(items[4])), (None, " ".join(items[5]))]
    leaks |= {(903, 4), (None, 5)}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(98, None), (99, "the of")], "item_id long, text string")
    docs = make_docs(rows).withColumn("seed", F.lit(1))
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == leaks
    kept = without_leaks(docs, benchmark)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {i for i, _ in leaks}


def test_every_place_of_replaced_words_is_found(make_docs, spark):
    replaced = {8: 1, 9: 1, 10: 2, 11: 2, 12: 2, 13: 2, 15: 2}
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in replaced}
    rows, leaks = [], set()
    for n, words in items.items():
        for places in [(), *combinations(range(n), replaced[n])]:
            passage = ["changed" if i in places else word for i, word in enumerate(words)]
            for before in (["one"], ["one", "two"]):
                leaks.add((len(rows), n))
                rows.append((len(rows), " ".join([*before, *passage, "after"])))
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(make_docs(rows), benchmark).collect()} == leaks


def test_hashes_are_compiled(spark, capsys):
    seeds = _seeds(spark.createDataFrame([(1, list(range(20))), (2, [1, 2, 3]), (3, [])], "text_key long, codes array<long>"))
    assert {(r.text_key, r["at"]) for r in seeds.collect()} == {(1, at) for at in range(20 - SPAN + 1)}
    assert seeds.count() == len(MASKS) * (20 - SPAN + 1)
    capsys.readouterr()
    seeds.explain()
    plan = capsys.readouterr().out
    assert "xxhash64" in plan and "lambda" not in plan


def test_empty_tables(make_docs, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(make_docs([]), none).count() == 0
    assert without_leaks(make_docs([(1, "a"), (1, "a")]), none).count() == 2
