"""Linear fits with hundreds of features per model, from one pass over the rows.

A separate aggregate for every pair of features would be slow to plan and to run, so the pairs
of a model's rows are summed as matrices, one Arrow batch at a time. Rows are first brought
together by model; a hot model stays spread over several tasks, whose matrices are then merged.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelherd.operators.backtests import Moments, together
from modelherd.operators.fitting import COEFFICIENT_SCHEMA, ELASTIC_NET_PARAM, REG_PARAM
from modelherd.operators.splits import TEST
from modelherd.sources.tables import FEATURES, LABEL

BATCH_ROWS = 2000
CALENDAR = {"month": range(1, 13), "weekday": range(1, 8), "hour": range(24)}

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_wide(corr_xx: np.ndarray, corr_xy: np.ndarray, l1: float, l2: float, most_steps: int = 20_000, tol: float = 1e-10) -> np.ndarray:
    """Minimise 1/2 z'Cz - z'c + l2/2 |z|^2 + l1 |z|_1 for one model with many features.

    Alternating steps solve the quadratic part with a factorisation made once and shrink the
    result. They soon fix the signs of the weights, whose exact values one linear system gives.
    """
    values, vectors = np.linalg.eigh(corr_xx)
    pull = np.sqrt(max(l2, 1e-6) * values[-1])
    inverse = (vectors / (np.clip(values, 0, None) + l2 + pull)) @ vectors.T
    held, debt = np.zeros(len(corr_xy)), np.zeros(len(corr_xy))
    for step in range(1, most_steps + 1):
        free = inverse @ (corr_xy + pull * (held - debt))
        before, held = held, np.sign(free + debt) * np.maximum(np.abs(free + debt) - l1 / pull, 0.0)
        debt += free - held
        if step % 50 == 0:
            used = held != 0
            exact = np.zeros(len(held))
            exact[used] = np.linalg.solve(corr_xx[np.ix_(used, used)] + l2 * np.eye(used.sum()), corr_xy[used] - l1 * np.sign(held[used]))
            slope = np.abs(corr_xy - corr_xx @ exact)
            if np.all(exact[used] * held[used] > 0) and np.all(slope[~used] <= l1 * (1 + 1e-9) + 1e-12):
                return exact
            if max(np.abs(held - before).max(), np.abs(free - held).max()) <= tol:
                return held
    raise RuntimeError(f"no convergence after {most_steps} steps")


def fit_wide_moments(train: Moments, used: Sequence[int], reg_param: float, l1_ratio: float) -> tuple[np.ndarray, float]:
    """Weights (0 outside ``used``) and intercept; features that are constant in ``train`` get 0."""
    spread = np.sqrt(np.clip(np.diag(train.cov), 0, None))
    noise = 1e-12 * np.maximum(1.0, np.abs(train.mean))
    live = np.array([i for i in used if spread[i] > noise[i]], int)
    weights = np.zeros(len(train.mean) - 1)
    if len(live) and spread[-1] > noise[-1]:
        scale = spread[live]
        penalty = reg_param / spread[-1]
        z = solve_wide(train.cov[np.ix_(live, live)] / np.outer(scale, scale), train.cov[live, -1] / (scale * spread[-1]),
                       penalty * l1_ratio, penalty * (1 - l1_ratio))
        weights[live] = z * spread[-1] / scale
    return weights, float(train.mean[-1] - weights @ train.mean[:-1])


def _runs(batches: Iterator[pd.DataFrame], keys: list[str], read: Callable[[pd.DataFrame], Iterator[Moments]]) -> Iterator[tuple[tuple, Moments]]:
    """Merged moments of every run of equal keys; rows must be sorted by them."""
    current, total = None, None
    for batch in batches:
        for key, part in batch.groupby(keys, sort=True, dropna=False):
            if key != current and total is not None:
                yield current, total
                total = None
            current = key
            for found in read(part):
                total = together([total, found]) if total else found
    if total is not None:
        yield current, total


def wide_moments(rows: DataFrame, keys: Sequence[str], design: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """(keys, n, mean, cov): moments of the columns that ``design`` makes of rows, the label last."""
    keys = list(keys)
    kinds = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{kinds}, n bigint, mean array<double>, cov binary"

    def of_rows(part: pd.DataFrame) -> Iterator[Moments]:
        for at in range(0, len(part), BATCH_ROWS):
            x = design(part.iloc[at:at + BATCH_ROWS])
            apart = x - x.mean(axis=0)
            yield Moments(len(x), x.mean(axis=0), apart.T @ apart / len(x))

    def merge(read: Callable[[pd.DataFrame], Iterator[Moments]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for key, m in _runs(batches, keys, read):
                yield pd.DataFrame([(*key, m.n, m.mean, m.cov.tobytes())], columns=[*keys, "n", "mean", "cov"])
        return run

    near = rows.hint("rebalance", *[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    return near.mapInPandas(merge(of_rows), schema).repartition(*keys).sortWithinPartitions(*keys).mapInPandas(merge(_stored), schema)


def _stored(part: pd.DataFrame) -> Iterator[Moments]:
    for n, mean, cov in zip(part["n"], part["mean"], part["cov"]):
        yield Moments(int(n), np.array(mean), np.frombuffer(cov).reshape(len(mean), -1))


def fit_wide(train: DataFrame, features: Sequence[str], label: str = LABEL, reg_param: float = REG_PARAM, l1_ratio: float = ELASTIC_NET_PARAM) -> DataFrame:
    """The elastic net per ``model_name`` for any number of feature columns: (model_name, features, weights, intercept, n)."""
    columns = [*features, label]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, one in zip(batch["model_name"], _stored(batch)):
                weights, intercept = fit_wide_moments(one, range(len(features)), reg_param, l1_ratio)
                yield pd.DataFrame([(name, list(features), weights.tolist(), intercept, one.n)], columns=COEFFICIENT_SCHEMA.names)

    found = wide_moments(train.select("model_name", *columns), ["model_name"], lambda part: part[columns].to_numpy(float))
    return found.mapInPandas(solve, COEFFICIENT_SCHEMA)


def feature_sets(segments: Sequence[str | None], features: Sequence[str] = FEATURES) -> tuple[list[str], dict[str, list[int]]]:
    """Names of all derived features, and which of them each set uses."""
    base = list(features)
    curved = [f"{a}*{b}" for i, a in enumerate(base) for b in base[i:]]
    flags = lambda kind, values: [name for v in values for name in (f"{kind}={v}", *[f"{f}*{kind}={v}" for f in base])]
    parts = {"curved": curved, "segment": flags("segment", segments), "season": [n for kind, values in CALENDAR.items() for n in flags(kind, values)]}
    names = [*base, *parts["curved"], *parts["segment"], *parts["season"]]
    place = {name: i for i, name in enumerate(names)}
    sets = {"base": base, **{k: base + v for k, v in parts.items()}, "all": names}
    return names, {k: [place[n] for n in v] for k, v in sets.items()}


def _design(segments: Sequence[str | None], features: Sequence[str], label: str) -> Callable[[pd.DataFrame], np.ndarray]:
    """Columns in the order of :func:`feature_sets`, and the label."""
    def build(part: pd.DataFrame) -> np.ndarray:
        x = part[list(features)].to_numpy(float)
        columns = [x, *[x[:, [i]] * x[:, i:] for i in range(x.shape[1])]]
        flags = [part["segment"].isna() if v is None else part["segment"] == v for v in segments]
        flags += [part[kind] == v for kind, values in CALENDAR.items() for v in values]
        for flag in flags:
            on = flag.to_numpy(float)[:, None]
            columns += [on, x * on]
        return np.hstack([*columns, part[[label]].to_numpy(float)])

    return build


def compare_feature_sets(rows: DataFrame, segments: Sequence[str | None], features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """(model_name, feature_set, n_test, test_rmse, intercept, weights by name) for rows with a ``split``, ``segment``, month, weekday and hour.

    One pass sums all derived features of a model; the fit of each set and its error on the test
    rows come from parts of the same matrices. Models need one train and two test rows.
    """
    names, sets = feature_sets(segments, features)

    def study(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Mapping[str, tuple[str, Moments]] = {}
        for batch in batches:
            for name, split, one in zip(batch["model_name"], batch["split"], _stored(batch)):
                if split == TEST:  # sorts before train
                    held = {name: one}
                elif name in held and held[name].n >= 2:
                    out = []
                    for kind, used in sets.items():
                        weights, intercept = fit_wide_moments(one, used, REG_PARAM, ELASTIC_NET_PARAM)
                        rmse = float(np.sqrt(held[name].squared_error(weights, intercept) / held[name].n))
                        out.append((name, kind, held[name].n, rmse, intercept, {names[i]: float(weights[i]) for i in used}))
                    yield pd.DataFrame(out, columns=["model_name", "feature_set", "n_test", "test_rmse", "intercept", "weights"])

    columns = ["model_name", "split", "segment", *CALENDAR, *features, label]
    found = wide_moments(rows.select(*columns), ["model_name", "split"], _design(segments, features, label))
    return (found.repartition("model_name").sortWithinPartitions("model_name", "split")
            .mapInPandas(study, "model_name string, feature_set string, n_test bigint, test_rmse double, intercept double, weights map<string,double>"))
