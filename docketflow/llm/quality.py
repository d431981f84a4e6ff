"""Score texts for quality with supervised subword embeddings, trained in numpy.

A text is described by its words, pairs of words and the short runs of bytes inside them.  All are hashed
into one table of vectors; the vectors of a text are averaged, and a softmax layer turns the average into the
probability of each class.  Table and layer are learnt together by stochastic gradient descent.

Once trained, the layer is applied to the table itself: averaging is linear, so a text's log odds are the
average of one number per word and run, which makes scoring a lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS, SIZE = 1 << 17, 8
#: Lengths in bytes of the runs inside a word; a word's first and last run include the space beside it.
RUNS = (2, 3, 4)
#: Most labelled texts of each class that the model is fitted on.
TRAINING_ROWS = 3000
CUT = 0.5
EPOCHS = 6
#: Bytes of text that are hashed at once; memory stays at a few dozen times this, however long a text is.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * _MIX
    return ((mixed ^ (mixed >> np.uint64(29))) * _MIX >> np.uint64(64 - 17)).astype(np.int32)


def _chunks(text: str | None) -> Iterator[np.ndarray]:
    """The text's bytes with a space at both ends, cut at white space where possible."""
    data = np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), dtype=np.uint8)
    start = 0
    while start < len(data) - 1:
        end = min(start + CHUNK_BYTES, len(data))
        if end < len(data):
            spaces = np.flatnonzero(_SPACE[data[start + 1 : end]])
            end = start + 2 + int(spaces[-1]) if len(spaces) else end
        yield data[start:end]
        start = end - 1


def _features(data: np.ndarray) -> np.ndarray:
    """Buckets of all words, pairs of neighbouring words and runs in the bytes of a text."""
    space = _SPACE[data]
    letters = np.where(space, 32, data).astype(np.uint64)
    found = []
    gram = letters + np.uint64(1)
    for length in range(2, max(RUNS) + 1):
        gram = gram[:-1] * np.uint64(257) + letters[length - 1 :]
        if length in RUNS:
            inner = np.zeros(len(gram), dtype=bool)  # runs with white space between two of their letters
            for i in range(1, length - 1):
                inner |= space[i : i + len(gram)]
            alone = space[: len(gram)] & space[length - 1 :] if length == 2 else False
            found.append(gram[~(inner | alone)] + np.uint64(length << 50))
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if len(starts):
        # A word's hash is the sum of its bytes, each mixed with its place in the word.
        word = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(data))))
        place = np.arange(starts[0], len(data)) - starts[word]
        mixed = (letters[starts[0] :] + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(7)) * _MIX
        mixed = np.where(space[starts[0] :], np.uint64(0), mixed ^ (mixed >> np.uint64(31)))
        words = np.add.reduceat(mixed, starts - starts[0])
        # Pairs are hashed by their difference, so that every word repeated at once hits the same bucket.
        found += [words, (words[1:] - words[:-1]) ^ np.uint64(1)]
    return _bucket(np.concatenate(found)) if found else np.zeros(0, np.int32)


def _described(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text hits, and the share of each; a last entry that every text has stands for its end."""
    counts = np.zeros(BUCKETS + 1)
    counts[BUCKETS] = 1
    for chunk in _chunks(text):
        counts[:BUCKETS] += np.bincount(_features(chunk), minlength=BUCKETS)
    hit = np.flatnonzero(counts)
    return hit.astype(np.int32), (counts[hit] / counts.sum()).astype(np.float32)


@dataclass
class Model:
    """What a trained model needs for scoring: one number per bucket, and the odds that all texts share."""

    log_odds: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The probability of class 1, from 0 to 1."""
        total, count = float(self.log_odds[BUCKETS]), 1
        for chunk in _chunks(text):
            buckets = _features(chunk)
            total += float(self.log_odds[buckets].sum(dtype=np.float64))
            count += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(total / count + self.bias, -30, 30))))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], weights: tuple[float, float] = (1.0, 1.0), seed: int = 0) -> Model:
    """Learn from described texts and their labels, 0 or 1.

    ``weights`` says how many texts one of each class stands for.  Texts of one class only give every text
    that class's score; without any text all score 0.5.
    """
    rng = np.random.default_rng(seed)
    if len(set(labels)) < 2:
        certain = 0.0 if not labels else 5.0 if labels[0] else -5.0
        return Model(np.zeros(BUCKETS + 1, np.float32), certain)
    table = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS + 1, SIZE)).astype(np.float32)
    layer, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
    known = np.eye(2, dtype=np.float32)[labels]
    scale = np.asarray(weights, np.float32) / max(weights)
    steps, done = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            hit, share = texts[i]
            rate = 0.5 * (1 - done / steps) * scale[labels[i]]
            average = share @ table[hit]
            output = average @ layer + bias
            output = np.exp(output - output.max())
            error = output / output.sum() - known[i]
            # Frequent and rare buckets learn alike when the step is not shrunk by the share of each.
            table[hit] -= rate * np.outer(np.sqrt(share), layer @ error)
            layer -= rate * np.outer(average, error)
            bias -= rate * error
            done += 1
    return Model(table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit the model on labelled documents: at most ``rows`` good ones and ``rows`` poor ones.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: poor; null
    rows are left out, and a document labelled twice is poor if one label says so).  Which of more rows are
    taken follows a hash of the id.  Texts are described in the tasks that read them, so the driver gets
    at most one number per bucket and text.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = [known.where(F.col("quality") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for value in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    @F.pandas_udf("hit binary, share binary")
    def described(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[part.tobytes() for part in _described(t)] for t in texts], columns=["hit", "share"])

    found = sample.select("doc_id", "quality", described("text").alias("d")).select("doc_id", "quality", "d.*").toPandas()
    found = found.sort_values(["doc_id", "hit", "share"])
    texts = [(np.frombuffer(h, np.int32), np.frombuffer(s, np.float32)) for h, s in zip(found["hit"], found["share"])]
    taken = found["quality"].value_counts()
    return fit(texts, found["quality"].tolist(), tuple(counts.get(c, 0) / max(1, taken.get(c, 0)) for c in (0, 1)))


def quality(model: Model) -> Callable[[Column], Column]:
    """A column function that scores whole texts from 0 to 1 (good); null counts as empty.

    It keeps all rows and columns as they are, repeated ones too, and an empty table stays empty.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype("float64")

    return scored
