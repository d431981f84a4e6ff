"""Score texts for toxicity with a small convolutional network, trained on all labelled texts.

Words are hashed into two embedding tables, one by the whole word and one by its first letters, so
inflected forms share what was learnt.  Filters of several widths slide over the words; each keeps its
highest response in the text (max pooling), and a logistic layer weighs these.  A score of 0.7 is the
point where a text counts as toxic: the raw output is shifted so that this holds in every language,
which is told from the text's own function words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.llm.shingles import PUNCTUATION, word_hashes
from docketflow.operators.captures import pages_among
from docketflow.session import checkpoint_dir

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
STEM_BYTES = 5
#: Labelled texts that one task trains on before the tasks' networks are averaged.
TASK_ROWS = 4000
#: Changes of parameters are summed in units of 1 / UNIT, and outputs are counted in steps of STEP.
UNIT, STEP = 1 << 24, 1 / 256
CUT = 0.7
EPOCHS = 5
#: Function words by which a text's language is told; words that two languages share are left out.
FUNCTION_WORDS = {
    "en": "the and of to that with for it this are was",
    "de": "der die und das nicht mit von ist zu den auf für",
    "fr": "le les des et une dans est pour du au sur",
    "es": "el los las que y del para por con una como",
}


def _buckets(text: str | None, stem: int = 0) -> np.ndarray:
    return (word_hashes(text, PUNCTUATION, stem) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _language_table() -> np.ndarray:
    table = np.zeros(BUCKETS, dtype=np.int8)
    for i, words in enumerate(FUNCTION_WORDS.values(), 1):
        table[_buckets(words)] = i
    return table


_LANGUAGES = _language_table()


@dataclass
class Network:
    """The parameters; ``thresholds`` holds the raw output at which each language's texts are toxic."""

    words: np.ndarray
    stems: np.ndarray
    filters: list[np.ndarray]
    offsets: list[np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def pooled(self, words: np.ndarray, stems: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The embedded text, where each filter responds most, and those responses."""
        embedded = np.zeros((len(words) + WIDTHS[-1], SIZE), dtype=np.float32)
        embedded[: len(words)] = self.words[words] + self.stems[stems]
        places, best = [], []
        for width, own, offset in zip(WIDTHS, self.filters, self.offsets):
            last = len(embedded) - width + 1
            response = sum(embedded[i : last + i] @ own[i] for i in range(width))
            place = response.argmax(axis=0)
            places.append(place)
            best.append(response[place, np.arange(FILTERS)] + offset)
        return embedded, places, np.maximum(np.concatenate(best), 0)

    def output(self, words: np.ndarray, stems: np.ndarray) -> tuple[float, int]:
        """The output before the threshold, and the language's number (0: unknown)."""
        votes = np.bincount(_LANGUAGES[words], minlength=len(FUNCTION_WORDS) + 1)[1:]
        language = int(votes.argmax()) + 1 if votes.any() else 0
        return float(self.pooled(words, stems)[2] @ self.weights + self.bias), language

    def score(self, text: str | None) -> float:
        raw, language = self.output(_buckets(text), _buckets(text, STEM_BYTES))
        return float(1 / (1 + np.exp(-np.clip(raw - self.thresholds[language] + np.log(CUT / (1 - CUT)), -30, 30))))


def _log_odds(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How much more often a bucket occurs in toxic texts than in others, as smoothed log odds."""
    share = (counts + 1) / (sizes + 2)
    return np.log(share[:, 1] / share[:, 0]).clip(-3, 6)


def _step(net: Network, words: np.ndarray, stems: np.ndarray, label: int, weight: float, rate: float) -> None:
    """One step of gradient descent on one text; only the words that filters respond to are moved."""
    embedded, places, pooled = net.pooled(words, stems)
    error = weight * (1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.bias, -30, 30))) - label)
    through = np.clip(error * net.weights * (pooled > 0), -1, 1)
    net.weights -= rate * error * pooled.clip(max=10)
    net.bias -= rate * error
    for k, width in enumerate(WIDTHS):
        own = through[k * FILTERS : (k + 1) * FILTERS]
        at = places[k] + np.arange(width)[:, None]
        change = rate * own[:, None] * net.filters[k].transpose(0, 2, 1)
        real = at < len(words)
        np.subtract.at(net.words, words[at[real]], change[real])
        np.subtract.at(net.stems, stems[at[real]], change[real])
        net.filters[k] -= rate * (own[:, None] * embedded[at]).transpose(0, 2, 1)
        net.offsets[k] -= rate * own


def _threshold(outputs: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the gap between ascending outputs that gives the least errors.

    ``toxic`` and ``clean`` are the numbers of texts with each output.
    """
    missed = np.concatenate([[0], np.cumsum(toxic)])
    wrong = clean.sum() - np.concatenate([[0], np.cumsum(clean)])
    ends = np.concatenate([[outputs[0] - 2], outputs, [outputs[-1] + 2]])
    errors = missed + wrong
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax(ends[best + 1] - ends[best])]
    return float((ends[widest] + ends[widest + 1]) / 2)


def fit(counts: np.ndarray, sizes: np.ndarray, seed: int = 0) -> Network:
    """A network whose embeddings start from how often words occur in toxic and in clean texts.

    ``counts`` has a row for each word bucket, then for each stem bucket: the clean and the toxic texts that
    hold it.  ``sizes`` are the numbers of clean and toxic texts.  Without texts of both classes nothing can
    be learnt, and every text will score near 0.
    """
    rng = np.random.default_rng(seed)
    noise = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    filters = [noise(w, SIZE, FILTERS) for w in WIDTHS]
    offsets = [np.zeros(FILTERS, dtype=np.float32) for _ in WIDTHS]
    net = Network(noise(BUCKETS, SIZE) / 10, noise(BUCKETS, SIZE) / 10, filters, offsets, noise(FILTERS * len(WIDTHS)))
    if np.count_nonzero(sizes) < 2:
        net.thresholds += 1e6
        return net
    odds = _log_odds(counts, sizes)
    net.words[:, 0] += odds[:BUCKETS] / 2
    net.stems[:, 0] += odds[BUCKETS:] / 2
    for own in net.filters:
        own[:, 0, :] = np.abs(own[:, 0, :]) * 3
    net.weights = np.abs(net.weights)
    return net


def _rows(net: Network) -> np.ndarray:
    """A copy of all trained parameters as rows of ``SIZE`` numbers."""
    parts = [net.words, net.stems, *net.filters, *net.offsets, net.weights, np.full(SIZE, net.bias)]
    return np.concatenate([p.reshape(-1, SIZE) for p in parts]).astype(np.float32)


def _with_rows(net: Network, rows: np.ndarray) -> Network:
    """The network with the parameters that ``_rows`` gave."""
    parts = [net.words, net.stems, *net.filters, *net.offsets, net.weights]
    cuts = np.cumsum([p.size // SIZE for p in parts])
    words, stems, *others, weights = (own.reshape(p.shape) for own, p in zip(np.split(rows, cuts), parts))
    return Network(words, stems, others[: len(WIDTHS)], others[len(WIDTHS) :], weights, float(rows[-1, 0]), net.thresholds)


def _hashed(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Word buckets, stem buckets and label of each example."""
    for words, stems, toxic in zip(batch["words"], batch["stems"], batch["toxic"]):
        yield np.frombuffer(words, np.uint16).astype(np.int64), np.frombuffer(stems, np.uint16).astype(np.int64), int(toxic)


def _examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled document with its hashed words, dealt to tasks by id; a fifth is not ``fitted``."""
    checkpoint_dir(docs.sparkSession)
    known = labels.where("toxic is not null").groupBy(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"))
    known = known.agg(F.max("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    size = known.count()
    tasks = -(-size // TASK_ROWS) or 1

    @F.pandas_udf("words binary, stems binary")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        both = [[_buckets(t, stem).astype(np.uint16).tobytes() for t in texts] for stem in (0, STEM_BYTES)]
        return pd.DataFrame({"words": both[0], "stems": both[1]})

    chosen = pages_among(docs.select("doc_id", "text"), known, "doc_id").select("doc_id", hashed("text").alias("hashed"))
    dealt = chosen.select("doc_id", "hashed.*").repartition(tasks, "doc_id").join(known.repartition(tasks, "doc_id"), "doc_id")
    order = F.xxhash64("doc_id", F.lit("order"))
    fitted = (F.pmod(order, F.lit(5)) > 0) | F.lit(size < 50)
    examples = dealt.select("toxic", fitted.alias("fitted"), "words", "stems", order.alias("order"))
    return examples.sortWithinPartitions("order", "words").drop("order").checkpoint()


def _counts(examples: DataFrame) -> np.ndarray:
    """For each word bucket, then each stem bucket: the clean and toxic fitted texts that hold it."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2 * BUCKETS, 2), dtype=np.int64)
        for batch in batches:
            for words, stems, toxic in _hashed(batch):
                counts[np.unique(words), toxic] += 1
                counts[BUCKETS + np.unique(stems), toxic] += 1
        rows = np.flatnonzero(counts.any(axis=1))
        yield pd.DataFrame({"bucket": rows, "clean": counts[rows, 0], "toxic": counts[rows, 1]})

    parts = examples.where("fitted").mapInPandas(counted, "bucket long, clean long, toxic long")
    found = parts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow().to_pandas()
    counts = np.zeros((2 * BUCKETS, 2))
    counts[found["bucket"]] = found[["clean", "toxic"]]
    return counts


def _trained(net: Network, examples: DataFrame, balance: float, rate: float) -> Network:
    """The network after all fitted examples: each task trains on its own, then their changes are averaged.

    A parameter moves by the mean over the tasks that changed it.  Changes are summed as whole numbers, so
    that the result does not depend on the order in which tasks end.
    """
    names = [f"v{i}" for i in range(SIZE)]

    def changed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, rng = _rows(net), np.random.default_rng(0)
        own = _with_rows(net, before.copy())
        for batch in batches:
            texts = list(_hashed(batch))
            for i in rng.permutation(len(texts)):
                words, stems, toxic = texts[i]
                _step(own, words, stems, toxic, balance if toxic else 1.0, rate)
        change = np.rint((_rows(own) - before).astype(np.float64) * UNIT).astype(np.int64)
        rows = np.flatnonzero(change.any(axis=1))
        yield pd.DataFrame(change[rows], columns=names).assign(place=rows)

    parts = examples.where("fitted").mapInPandas(changed, ", ".join(f"{n} long" for n in [*names, "place"]))
    mean = parts.groupBy("place").agg(*(F.avg(n).alias(n) for n in names)).toArrow().to_pandas()
    rows = _rows(net)
    rows[mean["place"]] += (mean[names].to_numpy() / UNIT).astype(np.float32)
    return _with_rows(net, rows)


def _set_thresholds(net: Network, examples: DataFrame) -> None:
    """Set the thresholds by the outputs of all examples, counted in steps of ``STEP``."""

    def outputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(*net.output(words, stems), toxic) for words, stems, toxic in _hashed(batch)]
            yield pd.DataFrame([(int(raw // STEP), language, toxic) for raw, language, toxic in found], columns=["step", "language", "toxic"])

    steps = examples.mapInPandas(outputs, "step long, language int, toxic int").groupBy("language", "step")
    counts = steps.agg(F.sum("toxic").alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).toArrow().to_pandas()
    for language in range(len(net.thresholds)):
        own = counts[counts["language"] == language] if language else counts
        own = own.groupby("step")[["toxic", "clean"]].sum().sort_index()
        if not language:
            net.thresholds[:] = _threshold((own.index.to_numpy() + 0.5) * STEP, own["toxic"].to_numpy(), own["clean"].to_numpy())
        elif own.sum().min() >= 20:
            net.thresholds[language] = _threshold((own.index.to_numpy() + 0.5) * STEP, own["toxic"].to_numpy(), own["clean"].to_numpy())


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Train the network on four fifths of all labelled documents and set the thresholds on all of them.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out, and a document labelled
    twice is toxic if one label says so).  Needs a checkpoint folder, where the hashed words are kept.
    """
    examples = _examples(docs, labels)
    found = {r["toxic"]: r["count"] for r in examples.where("fitted").groupBy("toxic").count().collect()}
    sizes = np.array([found.get(0, 0), found.get(1, 0)])
    if not sizes.all():
        return fit([], sizes)
    net = fit(_counts(examples), sizes)
    for epoch in range(EPOCHS):
        net = _trained(net, examples, sizes[0] / sizes[1], 0.05 / (1 + epoch))
    _set_thresholds(net, examples)
    return net


def toxicity(net: Network) -> Callable[[Column], Column]:
    """A column function that scores whole texts from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(net.score, na_action=None).astype("float64")

    return scored


def without_toxic(docs: DataFrame, net: Network) -> DataFrame:
    """The documents that score under 0.7, all columns as they came; null and empty texts stay as scored."""
    return docs.where(toxicity(net)(F.col("text")) < CUT)
