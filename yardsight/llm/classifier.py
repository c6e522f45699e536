"""Text quality on a graded scale by ordinal cumulative-link regression.

One set of weights over hashed text features gives every document a score, and ordered
thresholds cut the score into grades: P(grade > j) = sigmoid(score - threshold j).
From these tail probabilities follow the expected grade and the selection.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
MAX_LABELLED = 8000      # labelled documents that the weights are fitted on
MIN_DOCS = 4             # a feature must occur in so many of them
STEPS = 150
PENALTY = 1e-4
REMEMBERED = 300_000

GRADES = 3               # 0 harmful, 1 poor, 2 good
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")


def _bucket(token: str) -> int:
    return zlib.crc32(token.encode("utf-8", "surrogatepass")) % BUCKETS


def tokens(text: str) -> set[str]:
    """The distinct lower-case words and runs of punctuation of a whole text, and its shape.

    The shape is the share of words in capitals, of words that repeat the one before,
    and of punctuation runs, each in tenths.
    """
    found = TOKEN.findall(text)
    if not found:
        return set()
    lower = [t.lower() for t in found]
    capitals = sum(map(str.isupper, found))
    again = sum(map(str.__eq__, lower, lower[1:]))
    marks = len(found) - sum(map(str.isalpha, found))
    shape = {f"\0{name}{10 * n // len(found)}" for name, n in
             (("capitals", capitals), ("again", again), ("marks", marks))}
    return shape.union(lower)


class OrdinalModel:
    """Weights shared by all grades, and the thresholds between the grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds
        self.known: dict[str, float] = {}

    def score(self, text: str) -> float:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found, known = tokens(text), self.known
        for token in found.difference(known):
            known[token] = float(self.weights[_bucket(token)])
        return sum(map(known.__getitem__, sorted(found)))

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > j) for each score and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit(features: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood with a penalty that sets uninformative weights to zero, by accelerated steps."""
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.concatenate(features) if features else np.empty(0, np.int64)
    common = np.bincount(column, minlength=BUCKETS) >= MIN_DOCS
    row, column = row[common[column]], column[common[column]]
    used, column = np.unique(column, return_inverse=True)
    n, top = len(grades), GRADES - 1
    held = np.bincount(row, minlength=n)
    # No step is longer than the curvature of the likelihood allows.
    rate = 4 * n / np.maximum(np.bincount(column, held[row], len(used)), 1)
    share = np.clip([np.mean(grades > j) for j in range(top)], 1e-3, 1 - 1e-3)
    thresholds, shift = np.log((1 - share) / share), 4 / max(1, held.mean())
    weights = ahead = np.zeros(len(used))
    at = np.arange(n)
    for step in range(STEPS):
        scores = np.bincount(row, ahead[column], n)
        below = np.column_stack([np.zeros(n), 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds, -50, 50))),
                                 np.ones(n)])
        low, high = below[at, grades], below[at, grades + 1]
        slope = np.bincount(column, ((1 - low - high) / n)[row], len(used))
        moved = ahead - rate * slope
        last, weights = weights, np.sign(moved) * np.maximum(np.abs(moved) - rate * PENALTY, 0)
        ahead = weights + step / (step + 3) * (weights - last)
        mass = np.maximum(high - low, 1e-9)
        by_threshold = np.array([(np.sum((low * (1 - low) / mass)[grades == j + 1])
                                  - np.sum((high * (1 - high) / mass)[grades == j])) / n for j in range(top)])
        thresholds = np.maximum.accumulate(thresholds - shift * by_threshold)
    full = np.zeros(BUCKETS)
    full[used] = weights
    return OrdinalModel(full, thresholds)


def graded(labels: DataFrame) -> DataFrame:
    """Grades from labels (doc_id, quality, toxic): toxic 0, poor 1, good 2; the lowest of repeated ones."""
    return (labels.where("doc_id IS NOT NULL AND (toxic = 1 OR quality IS NOT NULL)")
            .select("doc_id", F.expr("CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 ELSE 2 END").alias("grade"))
            .groupBy("doc_id").agg(F.min("grade").alias("grade")))


def train(docs: DataFrame, grades: DataFrame, max_labelled: int = MAX_LABELLED) -> OrdinalModel | None:
    """Fits the model on at most ``max_labelled`` of the ``docs`` with a grade, chosen by a hash of the id.

    None if fewer than two grades occur.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({_bucket(t) for t in tokens(text.as_py() or "")}) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                                             names=["grade", "features"])

    # Grades of documents that aren't there must not take the place of others.
    present = grades.join(docs.select("doc_id"), "doc_id", "left_semi")
    # At most max_labelled rows of two numbers, so the documents' texts needn't be shuffled.
    chosen = F.broadcast(present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
                         .select(F.col("doc_id").alias("labelled"), "grade"))
    rows = (docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled"))
            .select("grade", F.col("text").cast("string")).mapInArrow(run, "grade int, features array<int>").toArrow())
    y = rows.column("grade").to_numpy()
    if len(np.unique(y)) < 2:
        return None
    return fit([np.asarray(f, np.int64) for f in rows.column("features").to_pylist()], y.astype(np.int64))


def grade_documents(docs: DataFrame, labels: DataFrame, *, least_grade: int = GRADES - 1,
                    least_probability: float = 0.5) -> DataFrame:
    """Columns ``document``, a struct of the documents' columns, and ``grading``.

    ``grading`` has expected_grade, tail_probability and kept.  ``tail_probability`` is that
    of ``least_grade`` or more; a document is kept if it reaches ``least_probability``.  Null
    and empty texts score like a text without any known word.  If the labels don't hold two
    grades nothing can be learnt: the numbers are null and all documents are kept.  No rows
    give no rows.
    """
    model = train(docs, graded(labels))
    if model is None:
        return docs.select(F.struct("*").alias("document"), F.expr(
            "struct(CAST(NULL AS double) AS expected_grade, CAST(NULL AS double) AS tail_probability, true AS kept)"
        ).alias("grading"))

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        tails = model.tails(np.array([model.score(t or "") for t in texts], float))
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "tail_probability": tails[:, least_grade - 1]})

    # Made into a struct only afterwards, the columns that nobody reads needn't wait for the grades.
    found = "_" * (max(map(len, docs.columns)) + 1)
    held = docs.select("*", grade(F.col("text").cast("string")).alias(found))
    return held.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.struct(
        F.col(found)["expected_grade"].alias("expected_grade"), F.col(found)["tail_probability"].alias("tail_probability"),
        (F.col(found)["tail_probability"] >= least_probability).alias("kept")).alias("grading"))
