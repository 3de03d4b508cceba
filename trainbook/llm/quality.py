"""Document quality: an ordinal regression on graded ratings over hashed words.

One weight vector and a rising series of thresholds describe all grades:
P(grade <= k) = sigmoid(threshold_k - weights . features).
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+|[\d_]+")
REPEAT = "repeated word"
BEGINNING = 4


@lru_cache(1 << 18)
def _bucket(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a whole text: (buckets, values).

    Words, runs of punctuation and runs of digits count each by 1 + log of
    how often they occur, scaled to unit length. So do the first letters of
    longer words, which the forms of an inflected word share. Words that
    repeat the one before them are a feature of their own, by their share.
    """
    words = TOKEN.findall((text or "").lower())
    counts = Counter(words)
    if not counts:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    beginnings = Counter()
    for word, n in counts.items():
        if len(word) > BEGINNING:
            beginnings["^" + word[:BEGINNING]] += n
    counts.update(beginnings)
    at = np.fromiter(map(_bucket, counts), np.int32, len(counts))
    value = 1 + np.log(np.fromiter(counts.values(), np.float32, len(counts)))
    value /= np.linalg.norm(value)
    repeats = sum(map(eq, words, words[1:])) / len(words)
    return np.append(at, np.int32(_bucket(REPEAT))), np.append(value, np.float32(repeats))


@dataclass
class OrdinalModel:
    """Shared weights of the hashed features and one threshold below each grade but the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ...: one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def fit(rated: pd.DataFrame, steps: int = 250, penalty: float = 1e-5) -> OrdinalModel:
    """Fit by gradient descent (Adam) on rows of `grade` (0, 1, ...), `at` and `value`.

    Thresholds are kept in order by learning their positive differences. With
    a single grade, or no rows, the model gives every text the same score.
    """
    grades = rated["grade"].to_numpy(np.int64)
    k = max(1, int(grades.max(initial=0)))
    if not len(grades):
        return OrdinalModel(np.zeros(BUCKETS), np.full(1, -10.0))
    # Features are summed a thousand texts at a time, which bounds the memory of each step.
    pieces = []
    for low in range(0, len(grades), 1000):
        part = rated.iloc[low:low + 1000]
        pieces.append((slice(low, low + len(part)), np.repeat(np.arange(len(part), dtype=np.int32), part["at"].map(len)),
                       np.concatenate(part["at"].to_list()).astype(np.int32), np.concatenate(part["value"].to_list()).astype(np.float32)))
    reached = np.array([(grades >= j).mean() for j in range(1, k + 1)]).clip(1e-3, 1 - 1e-3)
    start = np.sort(np.log((1 - reached) / reached))
    shape = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    params, m, v = np.concatenate([np.zeros(BUCKETS), shape]), 0.0, 0.0
    n, own = len(grades), np.arange(len(grades))
    order = lambda s: s[0] + np.concatenate([[0.0], np.cumsum(np.exp(s[1:]))])
    for t in range(1, steps + 1):
        w, s = params[:BUCKETS], params[BUCKETS:]
        score = np.concatenate([np.bincount(row, value * w[at], own[texts].size) for texts, row, at, value in pieces])
        # below[j] = P(grade < j); a grade's probability is the difference of two of them.
        below = np.zeros((n, k + 2))
        below[:, 1:-1] = 1 / (1 + np.exp(np.clip(score[:, None] - order(s)[None, :], -50, 50)))
        below[:, -1] = 1
        slope = below * (1 - below)
        p = np.maximum(below[own, grades + 1] - below[own, grades], 1e-12)
        up, low = slope[own, grades + 1] / p, slope[own, grades] / p
        by_score = (up - low) / n
        by_cut = (np.bincount(grades, low, k + 1)[1:] - np.bincount(grades, up, k + 1)[:-1]) / n
        tail = np.cumsum(by_cut[::-1])[::-1]
        by_weight = sum(np.bincount(at, value * by_score[texts][row], BUCKETS) for texts, row, at, value in pieces)
        grad = np.concatenate([by_weight + penalty * w, tail[:1], tail[1:] * np.exp(s[1:])])
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        params = params - 1.0 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return OrdinalModel(params[:BUCKETS], order(params[BUCKETS:]))


def train(docs: DataFrame, ratings: DataFrame, max_rated: int = 8000) -> OrdinalModel:
    """Fit a model on `ratings` (doc_id, grade), at most `max_rated` of them, chosen by a hash of their id.

    Texts become features on all executors; one task, whose size `max_rated`
    bounds, fits the model, and only the model comes to the driver. Ratings
    without a grade or document are left out.
    """
    chosen = (ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, value = zip(*map(features, batch["text"])) if len(batch) else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grade": batch["grade"], "at": at, "value": value})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rated = list(batches)
        if rated:
            model = fit(pd.concat(rated).sort_values("doc_id", kind="stable"))
            yield pd.DataFrame({"weights": [model.weights], "thresholds": [model.thresholds]})

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("grade").cast("int"))
             .mapInPandas(encode, "doc_id long, grade int, at array<int>, value array<float>").repartition(1)
             .mapInPandas(learn, "weights array<double>, thresholds array<double>").toPandas())
    if not len(found):
        return fit(pd.DataFrame({"grade": [], "at": [], "value": []}))
    return OrdinalModel(np.array(found["weights"][0]), np.array(found["thresholds"][0]))


def score(docs: DataFrame, model: OrdinalModel, keep: float = 0.7) -> DataFrame:
    """`docs` with `expected_grade`, `top_probability` and `kept` (top probability of at least `keep`).

    The whole text counts; a null or empty text has no features and gets the
    grade of an average text. Every row gives a row.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.zeros(len(batch))
            for i, text in enumerate(batch["text"]):
                at, value = features(text)
                scores[i] = value @ model.weights[at]
            tails = model.tails(scores)
            yield batch.assign(expected_grade=tails.sum(1), top_probability=tails[:, -1], kept=tails[:, -1] >= keep)

    names = [c for c in docs.columns if c not in ("expected_grade", "top_probability", "kept")]
    kept = docs.select(*names)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(add, f"{kinds}, expected_grade double, top_probability double, kept boolean")


def grades(labels: DataFrame) -> DataFrame:
    """Graded ratings (doc_id, grade) from yes-or-no labels: 0 for poor text, 1 for good but toxic, 2 for good and clean."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))
