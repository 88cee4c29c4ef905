"""Text quality by a generalised additive model with pairwise interactions.

Every text is measured by some twenty numbers. The model has one lookup table per measure, over
ranges of its values, and one per chosen pair of measures; a score is the sum of the looked-up
values. Tables are learnt by boosting: shallow trees over one measure at a time, in turns, and
afterwards over one pair at a time, each adding a small correction to its table.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelherd.llm.scratch import written
from modelherd.llm.sharing import shared
from modelherd.llm.words import text_blocks, word_hashes

BINS = 32
PAIR_BINS = 8
PAIRS = 10
RATE = 0.1
LEAVES = 4

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789", "stop": b".!?", "comma": b",;:",
    "symbol": b"#$%&*+=<>@^_~\\/", "bar": b"|{}[]()", "quote": b"\"'`", "line": b"\n", "shout": b"!",
}
MEASURES = ["log_words", "word_bytes", "distinct_words", "top_word", "repeated_next", "distinct_pairs", "other_bytes", *_KINDS]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _distinct(keys: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, its number of distinct keys and the count of its most frequent one."""
    order = np.lexsort((keys, row))
    keys, row = keys[order], row[order]
    first = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])))[:len(keys)])
    top = np.zeros(rows, np.int64)
    np.maximum.at(top, row[first], np.diff(first, append=len(keys)))
    return np.bincount(row[first], minlength=rows), top


def measures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per text with the values of ``MEASURES``; a text without words has zeros."""
    size, rows = np.diff(bounds), len(bounds) - 1
    words, offsets = word_hashes(data, bounds)
    count = np.diff(offsets)
    row = np.repeat(np.arange(rows), count)
    distinct, top = _distinct(words, row, rows)
    same = row[1:] == row[:-1]
    pairs, _ = _distinct((words[:-1] * np.uint64(3) + words[1:])[same], row[1:][same], rows)
    table = np.zeros(256, np.int64)
    among = lambda chars: np.diff(np.concatenate(([0], np.cumsum(chars[data], dtype=np.int64)))[bounds])
    shares = []
    for chars in _KINDS.values():
        table[:] = 0
        table[list(chars)] = 1
        shares.append(_share(among(table), size))
    table[:] = np.arange(256) > 127
    space = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)]).astype(np.int64)
    return np.column_stack([np.log1p(count), _share(size - among(space), count), _share(distinct, count), _share(top, count),
                            _share(np.bincount(row[1:][same & (words[1:] == words[:-1])], minlength=rows), count), _share(pairs, count - 1),
                            _share(among(table), size), *shares]).astype(np.float32)


@dataclass
class QualityModel:
    """Upper edges of each measure's ranges, its table, and (first, second, table) of each pair."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of good quality for every row of measures."""
        bins = [np.searchsorted(edges, column) for edges, column in zip(self.edges, values.T)]
        total = self.start + sum(table[b] for table, b in zip(self.tables, bins))
        for i, j, table in self.pairs:
            total = total + table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The value of every range after at most ``LEAVES`` - 1 cuts, each where it helps most."""
    leaves = [(0, len(slope))]
    while len(leaves) < LEAVES:
        best = (1e-6, None, None)
        for a, b in leaves:
            left, mass = np.cumsum(slope[a:b])[:-1], np.cumsum(weight[a:b])[:-1]
            if len(left):
                gain = _gain(left, mass) + _gain(slope[a:b].sum() - left, weight[a:b].sum() - mass) - _gain(slope[a:b].sum(), weight[a:b].sum())
                at = int(gain.argmax())
                best = max(best, (gain[at], (a, b), a + at + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        a, b = best[1]
        leaves.remove((a, b))
        leaves += [(a, best[2]), (best[2], b)]
    value = np.zeros(len(slope))
    for a, b in leaves:
        value[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1.0)
    return value


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of the first measure with one of the second on either side, and its gain."""
    def halves(s: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best gain and place of a cut along the last axis, for each row."""
        s, w = np.cumsum(s, axis=-1), np.cumsum(w, axis=-1)
        gain = _gain(s[..., :-1], w[..., :-1]) + _gain(s[..., -1:] - s[..., :-1], w[..., -1:] - w[..., :-1])
        return gain.max(axis=-1), gain.argmax(axis=-1) + 1

    above, below = (np.cumsum(x, axis=0)[:-1] for x in (slope, weight)), (x.sum(axis=0) - np.cumsum(x, axis=0)[:-1] for x in (slope, weight))
    (high, at_high), (low, at_low) = halves(*above), halves(*below)
    cut = int((high + low).argmax())
    value = np.zeros(slope.shape)
    for rows, at in ((slice(0, cut + 1), at_high[cut]), (slice(cut + 1, None), at_low[cut])):
        for columns in (slice(0, at), slice(at, None)):
            value[rows, columns] = slope[rows, columns].sum() / (weight[rows, columns].sum() + 1.0)
    return value, float(high[cut] + low[cut] - _gain(slope.sum(), weight.sum()))


def fit_tables(values: np.ndarray, good: np.ndarray, turns: int = 200, pair_turns: int = 60) -> QualityModel:
    """Learn from one row of measures per text and whether it is good (1) or not (0)."""
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in values.T]
    bins = [np.searchsorted(e, column) for e, column in zip(edges, values.T)]
    model = QualityModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], [])
    total = np.full(len(good), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return good - chance, chance * (1 - chance)

    for _ in range(turns):
        for table, b in zip(model.tables, bins):
            slope, weight = slopes()
            step = RATE * _tree(np.bincount(b, slope, len(table)), np.bincount(b, weight, len(table)))
            table += step
            total += step[b]
    coarse = [b * PAIR_BINS // len(table) for b, table in zip(bins, model.tables)]
    spread = [np.arange(len(table)) * PAIR_BINS // len(table) for table in model.tables]
    grid = lambda i, j, x: np.bincount(coarse[i] * PAIR_BINS + coarse[j], x, PAIR_BINS ** 2).reshape(PAIR_BINS, -1)
    slope, weight = slopes()
    gains = {(i, j): _pair_tree(grid(i, j, slope), grid(i, j, weight))[1] for i, j in combinations(range(len(edges)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    tables = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(pair_turns):
        for i, j in chosen:
            slope, weight = slopes()
            step = RATE * _pair_tree(grid(i, j, slope), grid(i, j, weight))[0]
            tables[i, j] += step
            total += step[coarse[i], coarse[j]]
    model.pairs = [(i, j, table[np.ix_(spread[i], spread[j])]) for (i, j), table in tables.items()]
    return model


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, measures) of every row; a null text counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measures(data, bounds) for _, data, bounds in text_blocks(batch.column("body"))]
            values = np.concatenate([np.zeros((0, len(MEASURES)), np.float32), *found])
            lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, len(MEASURES), dtype=np.int32), values.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "measures"])

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("body"))
    return rows.mapInArrow(measure, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, measures array<float>")


def fit_quality(known: DataFrame, most_rows: int = 50_000) -> QualityModel:
    """Fit on rows of (measures, good), at most ``most_rows`` different ones, chosen by hash.

    Texts with equal measures, such as copies, count once, with the label most of them have. One task fits the
    model. Rows with a null label are not used; without any row every text scores one half.
    """
    rows = known.where("good is not null").groupBy("measures").agg(F.mode("good", True).alias("good"))
    rows = rows.orderBy(F.xxhash64("measures")).limit(most_rows)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.stack(b.column("measures").to_numpy(zero_copy_only=False)), b.column("good").to_numpy()) for b in batches if len(b)]
        if parts:
            model = fit_tables(*(np.concatenate(x) for x in zip(*parts)))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((model.start, model.edges, model.tables, model.pairs))])], ["model"])

    found = rows.select("measures", F.col("good").cast("double").alias("good")).coalesce(1).mapInArrow(fit, "model binary").first()
    if found is None:
        return QualityModel(0.0, [np.zeros(0)] * len(MEASURES), [np.zeros(1)] * len(MEASURES), [])
    return QualityModel(*pickle.loads(found.model))


def score_quality(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` of :func:`measured` with ``score``, the chance of good quality, instead of the measures."""
    fitted = shared(rows.sparkSession, model)

    @F.pandas_udf("double")
    def score(values):
        import pandas as pd

        return pd.Series(fitted().score(np.stack(values)) if len(values) else [], dtype="float64")

    return rows.withColumn("score", score("measures")).drop("measures")


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: str, doc_id: str = "doc_id", text: str = "text", quality: str = "quality") -> DataFrame:
    """(doc_id, held_out, score) of every row of ``docs``.

    ``labels`` holds 1 (good) or 0 by document; documents for which the condition ``held_out`` on
    ``doc_id`` is true, and those without an id, teach the model nothing.
    """
    rows = written(measured(docs, doc_id, text).withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(True))), "text-measures")
    known = rows.where("not held_out").join(labels.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{quality}`").alias("good")), "doc_id")
    return score_quality(rows, fit_quality(known))
