"""Name variants against a comparison of all names with each other, on made-up landlords."""

import random
from collections import Counter
from itertools import combinations

from docketflow.plans.names import landlord_name_variants


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_equals_comparing_all_names(spark, scratch_dir):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_dir)
    rng = random.Random(8)
    names = ["Elm LLC", "ELM, L.L.C.", "elm llc", "...", "", "AAAAAAAAA", "AAAAAAAAAA", "AAAAAAAAAAB", "ABABABABAB", "ABABABABA", "Ñandú Hogar 9", "ÑANDÚ HOGAR 7"]
    for _ in range(45):
        base = "".join(rng.choice("ABCDE ") for _ in range(rng.randrange(2, 40))) + rng.choice(["", " PROPERTIES LLC"])
        names.append(base)
        for _ in range(3):
            letters = list(base)
            for _ in range(rng.randrange(1, 5)):
                at = rng.randrange(len(letters))
                letters[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "B", "."])
                letters = letters or ["A"]
            names.append("".join(letters))
    counts = Counter(names + names[:30])
    keys = {n: "".join(c for c in n.upper() if c.isalpha() or c.isdecimal()) for n in counts}
    expected = set()
    for a, b in combinations(sorted(n for n in counts if keys[n]), 2):
        edits = edit_distance(keys[a], keys[b])
        if edits * 10 <= max(len(keys[a]), len(keys[b])):
            expected.add((a, b, edits, counts[a], counts[b]))
    rows = [(n,) for n in counts.elements()] + [(None,)]
    found = [tuple(r) for r in landlord_name_variants(spark.createDataFrame(rows, "plaintiff_name string")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert len({e[2] for e in expected}) > 3
