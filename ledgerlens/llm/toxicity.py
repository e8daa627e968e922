"""Toxicity by a chain of linear classifiers, trained on labelled documents.

The categories are predicted one after another. Each model sees which words and word beginnings
a text holds, and the probabilities of the categories before it. For training, those
probabilities come from models that haven't seen the document (out of fold), so a later model
learns how far to trust the earlier ones.

At most ``MOST_LABELLED`` labelled documents are used for training; every document is scored,
over its whole text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_rows import batches_of, rows_of
from ledgerlens.workspace import checkpointed

MOST_LABELLED = 20_000
FEATURES = 1_500  # for each category
FOLDS = 3
STEPS = 100
RATE = 0.15
DECAY = 1e-5
CACHED_WORDS = 500_000


def features(word: str) -> list[str]:
    """The word without the marks around it, and its first letters, which inflected forms share."""
    word = word.strip(".,;:!?\"'()[]*%&$#|-")
    return [word, *(f"{word[:k]}-" for k in (4, 5, 6) if len(word) >= k)] if word else []


class _Known(dict):
    """Word -> numbers of its known features."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(self.numbers[f] for f in features(word) if f in self.numbers)
        return found

    def of(self, text: str) -> list[int]:
        return sorted({n for word in set(text.lower().split()) for n in self[word]})


@dataclass(frozen=True)
class Chain:
    """``weights[k]`` belongs to category k: one weight a feature, one for each category before
    it, and a constant."""

    categories: tuple[str, ...]
    numbers: dict[str, int]
    weights: list[np.ndarray]

    def probabilities(self, present: list[int]) -> list[float]:
        found: list[float] = []
        for weights in self.weights:
            total = weights[present].sum() + weights[len(self.numbers) : -1] @ np.array(found) + weights[-1]
            found.append(float(_logistic(total)))
        return found


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit(row: np.ndarray, column: np.ndarray, dense: np.ndarray, labels: np.ndarray, width: int) -> np.ndarray:
    """Logistic regression on 0/1 features (row, column) and ``dense`` ones. Each weight's steps
    follow the size of its own gradients (Adam), so rare words are learned as fast as common ones."""
    n = max(len(labels), 1)
    dense = np.c_[dense, np.ones(len(labels))]
    weights, mean, square = (np.zeros(width + dense.shape[1]) for _ in range(3))
    for k in range(1, STEPS + 1):
        error = _logistic(np.bincount(row, weights[column], len(labels)) + dense @ weights[width:]) - labels
        gradient = np.r_[np.bincount(column, error[row], width), dense.T @ error] / n + DECAY * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= RATE * (1 - k / (STEPS + 1)) * mean / (1 - 0.9**k) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return weights


def _scores(row: np.ndarray, column: np.ndarray, dense: np.ndarray, weights: np.ndarray) -> np.ndarray:
    width = len(weights) - dense.shape[1] - 1
    return _logistic(np.bincount(row, weights[column], len(dense)) + dense @ weights[width:-1] + weights[-1])


def fit_chain(categories: Sequence[str], numbers: dict[str, int], present: list[list[int]], labels: np.ndarray) -> Chain:
    """Fits the chain to documents given by their features; ``labels`` has a column a category."""
    row = np.repeat(np.arange(len(present)), [len(p) for p in present])
    column = np.array([n for p in present for n in p], dtype=int)
    fold = np.arange(len(present)) % FOLDS
    earlier, weights = np.zeros((len(present), 0)), []
    for k in range(len(categories)):
        weights.append(_fit(row, column, earlier, labels[:, k], len(numbers)))
        if k + 1 == len(categories):
            break
        unseen = np.zeros(len(present))
        for part in range(FOLDS):
            others, own = fold != part, fold == part
            place = np.cumsum(others) - 1
            used = others[row]
            fitted = _fit(place[row[used]], column[used], earlier[others], labels[others, k], len(numbers))
            unseen[own] = _scores(row, column, earlier, fitted)[own]
        earlier = np.c_[earlier, unseen]
    return Chain(tuple(categories), numbers, weights)


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], key: str = "doc_id", text: str = "text") -> Chain:
    """A chain for ``categories``, which are 0/1 columns of ``labels``. Rows with a null label or
    id, and documents without text, teach nothing; of documents that share an id, the text that
    sorts first does. Without labelled documents every probability is a half."""
    known = labels.select(F.col(key).alias("id"), F.array(*[F.col(c).cast("double") for c in categories]).alias("labels"))
    known = known.where(F.col("id").isNotNull() & F.forall("labels", lambda x: x.isNotNull())).distinct()
    # At most MOST_LABELLED rows, so small enough for every worker.
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(MOST_LABELLED)
    sample = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    sample = sample.join(F.broadcast(chosen), "id").groupBy("id", "labels").agg(F.min("text").alias("text"))
    sample = checkpointed(sample.select("id", "text", "labels"))
    width = len(categories)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(width + 1))
        for _, value, own in rows_of(batches):
            for feature in {f for word in set(value.lower().split()) for f in features(word)}:
                counts[feature] += [1, *own]
        schema = pa.schema([("feature", pa.string()), *((f"n{k}", pa.float64()) for k in range(width + 1))])
        yield from batches_of(((f, *n.tolist()) for f, n in counts.items()), schema)

    names = [f"n{k}" for k in range(width + 1)]
    counts = sample.mapInArrow(count, "feature string, " + ", ".join(f"{n} double" for n in names))
    counts = checkpointed(counts.groupBy("feature").agg(*[F.sum(n).alias(n) for n in names]).where("n0 >= 3"))
    totals = sample.select(F.count("*"), *[F.avg(F.get("labels", F.lit(k))) for k in range(width)]).first()
    numbers: dict[str, int] = {}
    for k, rate in enumerate(totals[1:], 1):
        if rate and rate < 1:
            # Standard deviations between how often the category has the feature and chance.
            telling = F.abs(F.col(f"n{k}") - F.col("n0") * rate) / F.sqrt(F.col("n0") * rate * (1 - rate))
            for r in counts.orderBy(telling.desc(), "feature").limit(FEATURES).select("feature").collect():
                numbers.setdefault(r["feature"], len(numbers))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Known(numbers)
        schema = pa.schema([("id", pa.string()), ("present", pa.list_(pa.int32())), ("labels", pa.list_(pa.float64()))])
        yield from batches_of(((str(i), words.of(value), own) for i, value, own in rows_of(batches)), schema)

    rows = sorted(map(tuple, sample.mapInArrow(find, "id string, present array<int>, labels array<double>").collect()))
    return fit_chain(categories, numbers, [p for _, p, _ in rows], np.array([own for *_, own in rows]).reshape(-1, width))


def with_probabilities(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """Adds ``p_`` and the category's name for each category. Null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _Known(shared.value.numbers)
        for column in texts:
            for start in range(0, len(column), 200):
                few = column.slice(start, 200).to_pylist()
                yield pa.array([shared.value.probabilities(words.of(t or "")) for t in few], pa.list_(pa.float64()))

    # Not run again for each column that reads it.
    scores = F.arrow_udf(score, "array<double>").asNondeterministic()
    scored = docs.withColumn("_scores", scores(text))
    add = lambda df, k: df.withColumn(f"p_{chain.categories[k]}", F.get("_scores", F.lit(k)))
    return reduce(add, range(len(chain.categories)), scored).drop("_scores")
