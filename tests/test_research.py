"""The released table keeps its promise, and the effect of lawyers equals a fit by Newton's method."""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from docketflow.plans import research

PUBLISHED = (
    "court string, filed_date date, defendant_address string, is_open boolean, outcome string, "
    "defendant_attorney string, plaintiff_attorney string"
)


@pytest.fixture(autouse=True)
def checkpoints(spark, scratch_dir):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_dir)


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(11)
    rows = []
    for _ in range(900):
        court, year = rng.choice(["N", "N", "N", "S", "none", None]), rng.choice([2020, 2021, 2021, None])
        street = rng.choice(["1 Elm St 44101", "2 Elm St 44102-1234", "3 Elm St 44109", "4 Oak St 45001", "no code", None])
        tenant, landlord = rng.random() < 0.2, rng.random() < 0.8
        lost = rng.random() < 0.6 - 0.4 * tenant + 0.2 * landlord
        rows.append((
            court, year and dt.date(year, 5, 1), street, rng.random() < 0.1, research.JUDGMENT if lost else rng.choice(["DISMISSED", None]),
            "T" if tenant else None, "L" if landlord else None,
        ))
    return rows + [("RARE", dt.date(2020, 1, 1), "1 Elm St 44101", False, research.JUDGMENT, None, "L")] * 2


@pytest.mark.parametrize("k", [1, 5, 40])
def test_released_groups_are_large_enough(spark, cases, k):
    released = research.release_public_cases(spark.createDataFrame(cases, PUBLISHED), k).collect()
    groups = Counter((r.court, r.filed_year, r.area) for r in released)
    assert min(groups.values()) >= k
    assert len(released) == len(cases) if k == 1 else len(released) < len(cases)
    assert any(area and len(area) == 5 for _, _, area in groups) or k == 40


def test_odds_equal_newtons_method(spark, cases):
    found = {(r.term, r.level): (r.cases, r.odds_ratio) for r in research.attorney_effect(spark.createDataFrame(cases, PUBLISHED)).collect()}
    decided = [c for c in cases if not c[3]]
    terms = [("tenant_attorney", None), ("landlord_attorney", None)]
    terms += [("court", c) for c in {c[0] for c in decided}] + [("filed_year", y) for y in {c[1] and str(c[1].year) for c in decided}]

    def holds(case, term, level):
        if term == "court":
            return case[0] == level
        if term == "filed_year":
            return (case[1] and str(case[1].year)) == level
        return case[5 if term == "tenant_attorney" else 6] is not None

    x = np.array([[1.0] + [float(holds(c, *t)) for t in terms] for c in decided])
    y = np.array([float(c[4] == research.JUDGMENT) for c in decided])
    w, penalty = np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * len(terms))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    assert found == {t: (int(x[:, i + 1].sum()), pytest.approx(math.exp(w[i + 1]), rel=1e-5)) for i, t in enumerate(terms)}


def test_no_effect_without_two_outcomes(spark, cases):
    won = [c for c in cases if c[4] == research.JUDGMENT]
    for rows in (won, [], [c for c in cases if c[4] != research.JUDGMENT]):
        assert research.attorney_effect(spark.createDataFrame(rows, PUBLISHED)).isEmpty()
