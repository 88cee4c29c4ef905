"""Severity grades of texts by cumulative-link ordinal regression on hashed words.

Features are words and their first bytes, so that inflected and compound forms share weight.
The model has one weight per feature bucket, shared by all grades, and one threshold between
each grade and the next: P(grade <= k) = sigmoid(threshold_k - score).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelherd.llm.scratch import written
from modelherd.llm.sharing import shared
from modelherd.llm.words import text_blocks, word_hashes

BUCKET_BITS = 18
PREFIXES = (None, 4, 6, 8)
SCORED_BYTES = 1 << 18
LEAST_TEXTS = 5
LEAST_DEVIATIONS = 4.0


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade above the lowest: one row per text, one column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))

    def grade(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade of each UTF-8 text and its chance of any above the lowest, from small blocks to save memory."""
        found = [np.zeros((0, len(self.thresholds)))]
        for _, data, bounds in text_blocks(column, SCORED_BYTES):
            row, bucket, value = _features(data, bounds)
            found.append(self.above(np.bincount(row, value * self.weights[bucket], len(bounds) - 1)))
        above = np.concatenate(found)
        return above.sum(axis=1), above[:, 0] if above.shape[1] else np.zeros(len(above))


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and weight (log of 1 + count) of every feature bucket in each text."""
    found = []
    for k, prefix in enumerate(PREFIXES):
        words, starts = word_hashes(data, bounds, prefix)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(starts))
        found.append((row << BUCKET_BITS) | (words * np.uint64(2 * k + 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1), np.log1p(counts)


class _Features:
    """Features of the labelled texts, kept small until it is known which buckets tell grades apart."""

    def __init__(self):
        self.grades = np.zeros(0, np.int64)
        self.texts, self.high = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, grades: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> None:
        row, bucket, value = _features(data, bounds)
        self.texts += np.bincount(bucket, minlength=1 << BUCKET_BITS)
        self.high += np.bincount(bucket, grades[row] > 0, 1 << BUCKET_BITS)
        self.parts.append(((row + len(self.grades)).astype(np.int32), bucket.astype(np.int32), value.astype(np.float32)))
        self.grades = np.concatenate([self.grades, grades])

    def telling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The features in enough texts whose share of higher grades differs clearly from the average."""
        share = (self.grades > 0).mean()
        spread = np.sqrt(self.texts * share * (1 - share))
        keep = (self.texts >= LEAST_TEXTS) & (np.abs(self.high - self.texts * share) > LEAST_DEVIATIONS * spread)
        row, bucket, value = (np.concatenate(x) for x in zip(*[tuple(x[keep[part[1]]] for x in part) for part in self.parts]))
        return row.astype(np.int64), bucket.astype(np.int64), value.astype(np.float64)


def _fit(features: _Features, split: bool, penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    grades, (row, bucket, value) = features.grades, features.telling()
    weights, thresholds = _solve(grades, row, bucket, value, penalty, steps)
    if split and len(thresholds):
        scores, top = np.bincount(row, value * weights[bucket], len(grades)), grades == grades.max()
        grades = grades + (top & (scores > np.median(scores[top])))
        weights, thresholds = _solve(grades, row, bucket, value, penalty, steps)
    return weights, thresholds


def labelled_texts(docs: DataFrame, labels: DataFrame, grade: str, most_rows: int = 10_000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(grade, text) of at most ``most_rows`` different labelled texts, those with the smallest hashes.

    Ids and hashes settle which ones these are, so only the chosen texts are moved. Copies of a
    text count once, with the grade that most of them have.
    """
    order = F.xxhash64(F.col(f"`{text}`")).alias("order")
    known = docs.where(F.col(f"`{text}`").isNotNull()).select(F.col(f"`{doc_id}`").alias("doc_id"), order)
    graded = labels.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{grade}`").cast("int").alias("grade")).where("grade is not null")
    chosen = written(known.join(graded, "doc_id").groupBy("order").agg(F.mode("grade", True).alias("grade")).orderBy("order").limit(most_rows), "labelled-hashes")
    texts = docs.select(order, F.col(f"`{text}`").alias("text")).join(F.broadcast(chosen), "order")  # at most most_rows rows of two numbers
    return written(texts.groupBy("order").agg(F.first("grade").alias("grade"), F.first("text").alias("text")).select("grade", "text"), "labelled-texts")


def fit_severity(labelled: DataFrame, grade: str = "grade", text: str = "text", most_rows: int = 10_000, split_top: bool = False,
                 penalty: float = 1.0, steps: int = 300) -> SeverityModel:
    """Fit on at most ``most_rows`` different labelled texts, those with the smallest hashes.

    Copies of a text count once, so that a much-copied one weighs no more than others, with
    the grade that most of them have (the lowest such grade at a tie).
    ``grade`` holds whole numbers from 0. With ``split_top`` the highest grade is cut in two at
    the median score of a first fit, for labels that only say yes or no. Rows with a null grade or text are not used. One
    task fits the model. With one grade or none to learn from, every text gets that grade.
    """
    rows = labelled.select(F.col(f"`{grade}`").cast("int").alias("grade"), F.col(f"`{text}`").alias("text")).where("grade is not null and text is not null")
    order = F.xxhash64("text")
    last = rows.select(order.alias("order")).distinct().orderBy("order").limit(most_rows).agg(F.max("order")).first()[0]
    rows = (rows.where(order <= F.lit(last)).groupBy(order.alias("order")).agg(F.mode("grade", True).alias("grade"), F.first("text").alias("text"))
            .orderBy("order").limit(most_rows).select("grade", F.col("text").cast("binary").alias("body")))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features()
        for batch in batches:
            grades = np.array(batch.column("grade").to_pylist(), np.int64)
            for first, data, bounds in text_blocks(batch.column("body")):
                features.add(grades[first:first + len(bounds) - 1], data, bounds)
        if len(features.grades):
            weights, thresholds = _fit(features, split_top, penalty, steps)
            yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary()), pa.array([thresholds.tobytes()], pa.binary())],
                                             ["weights", "thresholds"])

    model = rows.coalesce(1).mapInArrow(fit, "weights binary, thresholds binary").first()
    if model is None:
        return SeverityModel(np.zeros(1 << BUCKET_BITS, np.float32), np.zeros(0))
    return SeverityModel(np.frombuffer(model.weights, np.float32), np.frombuffer(model.thresholds))


def _solve(grades: np.ndarray, row: np.ndarray, bucket: np.ndarray, value: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Penalised maximum likelihood by Adam steps; thresholds stay in order through positive gaps."""
    used, column = np.unique(bucket, return_inverse=True)
    levels = int(grades.max())
    share = np.array([np.mean(grades <= k) for k in range(levels)]).clip(1e-3, 1 - 1e-3)
    start = np.log(share / (1 - share))
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    x = np.concatenate([np.zeros(len(used)), start[:1], gaps])
    first, second = np.zeros_like(x), np.zeros_like(x)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    n = len(grades)
    for step in range(1, steps + 1) if levels else ():
        weights, low, gap = x[:len(used)], x[len(used)], np.exp(x[len(used) + 1:])
        edges = np.concatenate(([-np.inf], low + np.concatenate(([0], np.cumsum(gap))), [np.inf]))
        score = np.bincount(row, value * weights[column], n)
        upper, lower = sigmoid(edges[grades + 1] - score), sigmoid(edges[grades] - score)
        chance = np.maximum(upper - lower, 1e-12)
        by_upper, by_lower = -upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = -(by_upper + by_lower)
        by_edge = np.bincount(grades, by_upper, levels + 1)[:levels] + np.bincount(grades, by_lower, levels + 1)[1:]
        later = np.cumsum(by_edge[::-1])[::-1]
        slope = np.concatenate([np.bincount(column, value * by_score[row], len(used)) + penalty * weights, later[:1], later[1:] * gap]) / n
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        x = x - 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(1 << BUCKET_BITS)
    weights[used] = x[:len(used)]
    gap = np.exp(x[len(used) + 1:])
    return weights, x[len(used)] + np.concatenate(([0], np.cumsum(gap))) if levels else np.zeros(0)


def score_severity(docs: DataFrame, model: SeverityModel, text: str = "text", severity: str = "severity", chance: str = "chance") -> DataFrame:
    """``docs`` with the expected severity grade and the chance of any grade above 0.

    A null text counts as empty; a text without words gets what the thresholds alone say. The
    new columns must not be named as existing ones; all rows and columns stay.
    """
    fitted = shared(docs.sparkSession, model)

    @F.arrow_udf("severity double, chance double")
    def grade(bodies: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in fitted().grade(bodies)], ["severity", "chance"])

    graded = docs.select("*", grade(F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")).alias("__grade"))
    return graded.select(*[F.col(f"`{c}`") for c in docs.columns], F.col("__grade.severity").alias(severity), F.col("__grade.chance").alias(chance))
