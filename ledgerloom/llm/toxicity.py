"""Toxicity grades from a cumulative-link ordinal regression.

Severity has ordered grades.  One weight per hashed word is shared by all
thresholds: P(grade > k) = sigmoid(w.x - threshold k), with x marking the words
that occur in a text.  The model is fitted on a bounded sample of labelled
rows and gives each text its expected severity.

Null, empty and blank texts have no words and get the grade of an average
text without any, below the first threshold.  Other columns may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import free_name, hash_words

BUCKETS = 1 << 18
# Labelled rows that the model is fitted on, at most.
TRAINING_ROWS = 16000
# A text counts as toxic from this probability of a grade above 0.
TOXIC_FROM = 0.25
# A word gets a weight when its texts are graded above 0 more or less often than
# others, by at least so many standard deviations.
LEAST_DEVIATIONS = 4.0
_LETTERS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def features(text: bytes | None) -> np.ndarray:
    """The buckets of the distinct words of a text, A to Z lower-cased."""
    if not text:
        return np.empty(0, np.int64)
    words = set(text.translate(_LETTERS).split())
    return np.unique((hash_words(list(words)) % np.uint64(BUCKETS)).astype(np.int64))


@dataclass
class SeverityModel:
    """Shared word weights and increasing thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, found: np.ndarray) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        return _sigmoid(self.weights[found].sum() - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 300, penalty: float = 1e-5) -> SeverityModel:
    """Maximum likelihood with an L1 penalty, by proximal gradient steps with
    a step size for each weight, over the words that tell grades apart.  Grades are 0, 1, ... without gaps; with a
    single grade every text gets it."""
    levels = int(grades.max(initial=0))
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    used, word = np.unique(np.concatenate([np.empty(0, np.int64), *rows]), return_inverse=True)
    share = (grades > 0).mean() if len(grades) else 0.0
    texts = np.bincount(word, minlength=len(used))
    graded = np.bincount(word, grades[owner] > 0, minlength=len(used))
    telling = np.abs(graded - texts * share) >= LEAST_DEVIATIONS * np.sqrt(texts * share * (1 - share))
    used, place = used[telling], np.cumsum(telling) - 1
    owner, word = owner[telling[word]], place[word[telling[word]]]
    weights, momentum, scale = (np.zeros(len(used)) for _ in range(3))
    above = np.array([(grades > k).mean() for k in range(levels)])
    thresholds = np.log((1 - above) / np.maximum(above, 1e-9))
    n = max(len(rows), 1)
    for step in range(1, steps + 1 if levels else 0):
        score = np.bincount(owner, weights[word], minlength=n)
        tail = _sigmoid(score[:, None] - thresholds)
        ends = np.column_stack([np.ones(n), tail, np.zeros(n)])
        chosen = np.arange(n)
        share = np.maximum(ends[chosen, grades] - ends[chosen, grades + 1], 1e-12)
        slope = ends * (1 - ends)
        pull = (slope[chosen, grades] - slope[chosen, grades + 1]) / share / n
        gradient = np.bincount(word, pull[owner], minlength=len(used))
        momentum += 0.1 * (gradient - momentum)
        scale += 0.01 * (gradient**2 - scale)
        rate = 0.05 / (np.sqrt(scale / (1 - 0.99**step)) + 1e-4)
        weights += rate * momentum / (1 - 0.9**step)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        for k in range(levels):
            toward = (grades == k) * slope[:, k + 1] / share - (grades == k + 1) * slope[:, k + 1] / share
            thresholds[k] += 2.0 * toward.mean()
        thresholds = np.maximum.accumulate(thresholds)
    table = np.zeros(BUCKETS)
    table[used] = weights
    return SeverityModel(table, thresholds)


def fit_on_labels(
    documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS
) -> SeverityModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id, toxic and quality.  Grade 1 is a toxic text, grade 2
    one that annotators also found poor; a text that is not toxic has grade 0.
    Rows without a toxic label are left out."""
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1)
    known = labels.where("doc_id is not null and toxic is not null")
    known = known.groupBy("doc_id").agg(F.max(grade).alias("grade"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    @F.arrow_udf("array<long>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.int64()))

    # ``known`` has a bounded number of short rows.
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    sample = texts.join(F.broadcast(known), "doc_id").select("grade", found("text")).toArrow()
    rows = [np.asarray(r.values) for r in sample.column(1)]
    return fit(rows, sample.column(0).to_numpy().astype(np.int64))


def severity(spark: SparkSession, model: SeverityModel, text: Column) -> Column:
    """Struct of ``expected`` (expected grade), ``grade`` (the highest that
    is likely enough) and ``toxic`` (probability of any grade above 0)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("expected double, grade int, toxic double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [shared.value.probabilities(features(t.as_py())) for t in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([float(p.sum()) for p in rows], pa.float64()),
                pa.array([int((p >= TOXIC_FROM).sum()) for p in rows], pa.int32()),
                pa.array([float(p[0]) if len(p) else 0.0 for p in rows], pa.float64()),
            ],
            ["expected", "grade", "toxic"],
        )

    return score(text.cast("binary"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those graded above 0."""
    spark, name = documents.sparkSession, free_name(documents, "severity")
    model = fit_on_labels(documents, labels)
    scored = documents.withColumn(name, severity(spark, model, F.col("text")))
    return scored.where(F.col(f"{name}.grade") == 0).drop(name)


def severity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its expected severity, grade and probability of
    being toxic at all."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_on_labels(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = documents.select("doc_id", severity(spark, model, F.col("text")).alias("severity"))
    return scored.select(
        "doc_id",
        F.col("severity.expected").alias("expected_severity"),
        F.col("severity.grade").alias("grade"),
        F.col("severity.toxic").alias("toxic_probability"),
    )
