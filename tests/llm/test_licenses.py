import random
import re

from docketflow.llm.licenses import PHRASES, detections, scan_licenses, signature_rules

# Texts made up for the test.
TEXTS = [
    "Licensed under the Apache License, Version 2.0. cc-by; CC BY cc by-sa 4.0",
    "GNU General  Public\nLicense v3 or later, MIT license mit-license xmit license mit licenseé",
    "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "nothing here", "", None, "cc by cc by cc by", "É MIT LICENSE", "apache_license apache`license apachelicense",
]


def brute_force(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_brute_force(make_docs):
    rows = list(enumerate(TEXTS)) + [(50, "word " * 30_000 + "MIT license")]
    found = {r.doc_id: r for r in scan_licenses(make_docs(rows)).collect()}
    for doc_id, text in rows:
        r = found[doc_id]
        assert (r.n_words, r.n_phrases, r.first_word, r.last_word, r.phrase_labels) == brute_force(text)
        assert set(filter(None, r.phrase_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_a_long_text_full_of_statements(make_docs):
    text = "cc by " * 170_000
    [row] = scan_licenses(make_docs([(1, text)])).collect()
    assert (row.n_words, row.n_phrases, row.first_word, row.last_word) == (340_000, 170_000, 0, 339_998)
    assert len(row.detections) == 170_000 and row.labels == "cc-by"


def brute_force_detections(text):
    found = [(-r.priority, m.start() - m.end(), m.start(), m.end(), r.label) for r in signature_rules() for m in r.pattern.finditer(text)]
    kept = []
    for _, _, start, end, label in sorted(found):
        if not any(set(range(start, end)) & set(range(s, e)) for s, e, _ in kept):
            kept.append((start, end, label))
    return sorted(kept)


def test_detections_equal_brute_force():
    rng = random.Random(4)
    # Licence statements put together at random for the test.
    parts = ["gnu", "gpl", "general public license", "lesser", "version 2", "or later", "only", "mit license", "zlib libpng license", "cc by", "sa", "4.0", "apache", "license", ",", "2.0", "creative commons attribution"]
    for _ in range(200):
        text = " ".join(rng.choices(parts, k=12))
        assert detections(text) == brute_force_detections(text)


def labels(text):
    return [label for *_, label in detections(text.lower())]


def test_longer_and_more_specific_rules_win():
    assert labels("GNU General Public License version 3 or later") == ["gpl-3-or-later"]
    assert labels("the GNU Lesser General Public License, version 2.1") == ["lgpl-2.1"]
    assert labels("Apache License, Version 2.0; MIT License") == ["apache-2.0", "mit"]
    assert labels("CC BY-NC-SA 4.0") == ["cc-by-nc-sa-4.0"]
    assert labels("a gplx licence") == []


def test_there_are_hundreds_of_rules():
    assert len(signature_rules()) > 200


def test_empty_table(make_docs):
    assert scan_licenses(make_docs([])).count() == 0
