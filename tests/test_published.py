"""The published table and its reports against plain Python, on small made-up stores."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.operators import components as links
from docketflow.plans import published as pub

DAY = dt.date(2022, 1, 1)
RAW = ", ".join(f"{c} string" for c in [*schema.CASE_COLUMNS, "case_id"])


@pytest.fixture()
def raw(spark, scratch_dir):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_dir)

    def make(rows):
        return spark.createDataFrame([tuple(r.get(c.split()[0]) for c in RAW.split(", ")) for r in rows], RAW).repartition(3)

    return make


def test_ties_do_not_depend_on_order(raw):
    rows = [
        {"case_number": "A", "last_updated": "2022-01-02", "court": court, "judge": judge}
        for court, judge in ((None, "Z"), ("b", "A"), ("a", "Z"), ("b", "é"), ("b", "e"), (" ", "Z"))
    ]
    rows += [{"case_number": "A", "last_updated": None, "court": "z"}, {"case_number": "A", "last_updated": "2021-12-31", "court": "z"}]
    for seed in range(4):
        random.Random(seed).shuffle(rows)
        (found,) = pub.publish_cases(raw([*rows, {"case_id": "X"}, {"case_number": "B", "filed_date": "soon"}])).collect()
        assert (found.court, found.judge, found.is_open) == ("b", "é", True)


def test_amounts(spark):
    texts = {
        "$1,250.00": "1250.00", " 7 ": "7.00", "1,2,3.5": "123.50", "9" * 16 + ".99": "9" * 16 + ".99", "0.1 ": "0.10",
        "9" * 17: None, "$": None, ".50": None, "1,": None, ",1": None, "1.234": None, "-5": None, "$ 5": None, "٣": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", pub.parse_amount(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == {t: n and Decimal(n) for t, n in texts.items()}


def test_kaplan_meier_with_ties(raw):
    rng, rows, seen = random.Random(1), [], defaultdict(list)
    for i in range(300):
        court, days, decided = rng.choice(["N", "S", None]), rng.randrange(-2, 25), rng.random() < 0.6
        end = DAY + dt.timedelta(days=days)
        rows.append({"case_number": f"C{i}", "court": court, "filed_date": str(DAY), "last_updated": str(end)})
        rows[-1]["disposition"] = f"{end:%m/%d/%Y} - SETTLED" if decided else None
        if days >= 0:
            seen[court].append((days, decided))
    rows += [{"case_number": "U", "court": "N", "filed_date": str(DAY), "disposition": "NO DATE", "last_updated": "2022-02-01"}, {"case_number": "V"}]
    expected = {}
    for court, cases in seen.items():
        share = 1.0
        for day in sorted({d for d, decided in cases if decided}):
            risk, done = sum(d >= day for d, _ in cases), cases.count((day, True))
            share *= 1 - done / risk
            expected[court, day] = (risk, done, pytest.approx(share))
    found = pub.time_to_disposition(pub.publish_cases(raw(rows))).collect()
    assert {(r.court, r.days): (r.at_risk, r.decided, r.share_open) for r in found} == expected


def test_serial_filings_of_a_common_pair(raw):
    rng, rows, groups = random.Random(2), [], defaultdict(list)
    for i in range(400):
        pair = ("Acme  LLC ", "tenant") if i % 2 else (f"L{i % 40}", f"T{i % 60}")
        day = DAY + dt.timedelta(days=rng.randrange(200))
        rows.append({"case_number": f"{i:03}", "plaintiff_name": rng.choice([pair[0], pair[0].upper()]), "defendant_name": pair[1], "filed_date": str(day)})
        groups[" ".join(pair[0].upper().split()), pair[1].upper()].append((day, f"{i:03}"))
    rows += [rows[0], {"case_number": "x", "plaintiff_name": "Acme LLC", "defendant_name": "Tenant"}]
    expected = {}
    for cases in groups.values():
        cases.sort()
        for n, (day, number) in enumerate(cases):
            if len(cases) > 1:
                expected[number] = (len(cases), n + 1, (day - cases[n - 1][0]).days if n else None)
    found = pub.serial_filings(pub.publish_cases(raw(rows))).collect()
    assert {r.case_number: (r.filings, r.filing_no, r.days_since_previous) for r in found} == expected and len(found) == len(expected)


def union_find(edges):
    root = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        root[top(a)] = top(b)
    return top


def test_networks_with_chains_and_a_shared_address(raw):
    rng = random.Random(3)
    chain = [(f"Chain {i:03}", f"{j} Chain St") for i in range(90) for j in (i, i + 1)]
    shared = [(f"Tower {i}", "1 Tower Rd") for i in range(300)] + [("TOWER  7", None), ("tower 7", "9 Side St"), ("Aside", "9 side st")]
    loose = [(f"Lone {i % 30}", rng.choice([None, f"{i % 11} Elm", f"{i % 7} Oak"])) for i in range(80)] + [(None, "1 Tower Rd")]
    rows = [*chain, *shared, *loose]
    rng.shuffle(rows)
    def compact(text):
        return "".join(text.upper().split())

    named = [(n, a) for n, a in rows if n]
    top = union_find([(("n", compact(n)), ("a", compact(a)) if a else ("n", compact(n))) for n, a in named])
    members = defaultdict(list)
    for name, _ in named:
        members[top(("n", compact(name)))].append(name)
    expected = {(n, min(m), m.count(n), len(set(m)), len(m)) for m in members.values() for n in m}
    found = pub.landlord_networks(pub.publish_cases(raw([{"case_number": str(i), "plaintiff_name": n, "plaintiff_address": a} for i, (n, a) in enumerate(rows)])))
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_components_of_a_shuffled_chain(spark, scratch_dir):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_dir)
    order = random.Random(4).sample(range(1000), 200)
    found = links.components(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")).collect()
    assert len(found) == 200 and {r.component for r in found} == {min(order)}
