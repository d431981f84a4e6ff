import json
import random
import re
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from docketflow.llm.pii import KINDS, find_personal_data, sanitised, spans_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text):
    found = [(m.start(), KINDS.index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(found))


def test_patterns_equal_brute_force(make_docs):
    rng = random.Random(11)
    # Addresses and numbers made up for the test.
    parts = ["a@b.c", "@", ".", "x%y", "-", " ", "+", "4111 1111 1111 1111", "4111111111111111", "12", "256", "0", "1.2.3.4", "+49 (30) 123-45.67", "é", "🙂", "\n", "(", "a@b", "0007."]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 25)))) for i in range(1500)]
    rows += [(9000, None), (9001, ""), (9002, "9" * 30_000), (9003, "a." * 20_000 + "@" + "b." * 20_000 + "c"), (9004, "1 " * 20_000), (9005, "+1" + "(" * 20_000)]
    found = find_personal_data(make_docs(rows)).select("doc_id", spans_text(F.filter("spans", lambda s: s["rank"] < 4)).alias("spans"))
    result = {r.doc_id: r.spans for r in found.collect()}
    for doc_id, text in rows:
        assert result[doc_id] == brute_force(text), text and text[:200]


def test_telling_words_are_marked_only_beside_the_value(make_docs):
    # People and addresses made up for the test.
    rows = [(i, f"Zimtstern{'' if i % 2 else ','} wrote from jo@example.org about topic{'abcdefgh'[i]} again") for i in range(8)]
    rows += [(100 + i, f"somebody wrote about number{'abcdefghij'[i % 10]} again from here") for i in range(60)]
    rows += [(200, "write to jo@example.org"), (201, None)]
    found = find_personal_data(make_docs(rows)).join(make_docs(rows).select("doc_id", "text"), "doc_id")
    clean = {r.doc_id: r.clean for r in found.select("doc_id", sanitised(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert clean[1] == "[TERM] wrote from [EMAIL] about topicb again"
    assert clean[100] == rows[8][1] and clean[200] == "write to [EMAIL]"


def test_values_in_few_texts_have_telling_words_too(make_docs):
    # People and addresses made up for the test.
    rows = [(i, f"somebody wrote about number{'abcdefghij'[i % 10]} again, part {i}") for i in range(60)]
    rows += [(100, "Zimtstern wrote from jo@example.org again, call +49 30 1234567")]
    rows += [(200 + i, f"Mandelkern wrote from al@example.org about number{'abc'[i]}") for i in range(3)]
    found = find_personal_data(make_docs(rows)).join(make_docs(rows).select("doc_id", "text"), "doc_id")
    clean = {r.doc_id: r.clean for r in found.select("doc_id", sanitised(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert clean[100] == "[TERM] wrote from [EMAIL] again, [TERM] [PHONE]"
    assert clean[201] == "[TERM] wrote from [EMAIL] about numberb"
    assert clean[0] == rows[0][1]


def test_copies_of_a_text_do_not_hide_its_telling_words(make_docs):
    # People and addresses made up for the test.
    rows = [(i, f"somebody wrote from here about topic {i}") for i in range(60)]
    rows += [(100 + i, f"Zimtstern wrote from jo@example.org about topic {i % 6}") for i in range(120)]
    found = find_personal_data(make_docs(rows)).join(make_docs(rows).select("doc_id", "text"), "doc_id")
    clean = {r.doc_id: r.clean for r in found.select("doc_id", sanitised(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert clean == {i: text.replace("Zimtstern", "[TERM]").replace("jo@example.org", "[EMAIL]") for i, text in rows}


def test_long_texts_with_many_telling_words(make_docs):
    # Words and the address are made up for the test.
    letters = "abcdefghij"
    words = ["w" + "".join(letters[int(c)] for c in str(i)) + "x" for i in range(100_000)]
    text = "\u0130stanbul " + " ".join(words) + " \u00e9jo@example.org"
    rows = [(1, text), *((10 + i, f"somebody wrote about wax and wbx, part {i}") for i in range(60))]
    spans = {r.doc_id: r.spans for r in find_personal_data(make_docs(rows)).select("doc_id", "spans").collect()}
    marked = [(s.start, s.end) for s in spans[1] if s["rank"] == KINDS.index("term")]
    assert [text[s:e] for s, e in marked] == ["\u0130stanbul", *(w for w in words if w not in ("wax", "wbx"))]
    assert [text[s.start : s.end] for s in spans[1] if s["rank"] == 0] == ["jo@example.org"]
    assert all(not spans[10 + i] for i in range(60))


SHUFFLE_RUN = """
import random, sys
from docketflow.llm.pii import find_personal_data
from docketflow.session import build_session

log = sys.argv[1]
conf = {"spark.eventLog.enabled": "true", "spark.eventLog.dir": log, "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false"}
spark = build_session("local[2]", **conf, **{"spark.sql.shuffle.partitions": "2", "spark.sql.autoBroadcastJoinThreshold": "-1"})
rng = random.Random(5)
texts = [" ".join(rng.choice("abcdefghij") + rng.choice("abcdefghij") for _ in range(5000)) for _ in range(200)]
# The person and the address are made up for the test.
texts += ["Zimtstern, jo@example.org"]
docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
assert [r.doc_id for r in find_personal_data(docs).where("size(spans) = 2").collect()] == [200]
spark.stop()
"""


def test_texts_without_personal_data_are_not_shuffled(scratch_dir):
    root = Path(__file__).resolve().parents[2]
    subprocess.run([sys.executable, "-c", SHUFFLE_RUN, scratch_dir], cwd=root, check=True, timeout=600)
    (log,) = (f for f in Path(scratch_dir).iterdir() if f.is_file() and not f.name.startswith("."))
    tasks = [e["Task Metrics"] for e in map(json.loads, log.read_text().splitlines()) if e["Event"] == "SparkListenerTaskEnd"]
    shuffled = sum(t["Shuffle Write Metrics"]["Shuffle Bytes Written"] for t in tasks)
    assert 0 < shuffled < 200 * 15_000 / 20


def test_empty_table_and_repeated_rows(make_docs):
    assert find_personal_data(make_docs([])).count() == 0
    assert find_personal_data(make_docs([(1, "a@b.cd"), (1, "a@b.cd"), (None, "a@b.cd")])).count() == 3
