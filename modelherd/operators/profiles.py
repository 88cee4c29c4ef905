"""Feature profiles (count, mean, sample standard deviation) and their incremental merge.

A profile is one aggregation over the rows, partially combined before the
shuffle. Two profiles merge exactly with the parallel-variance formula, so a
stored profile can be updated with new rows without reading the old ones again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelherd.functions.columns import finite_or_null
from modelherd.functions.joins import broadcast_if_small
from modelherd.sources.tables import FEATURES


def _wide_profile(df: DataFrame, features: Sequence[str], by: Sequence[str]) -> DataFrame:
    aggs = []
    for i, f in enumerate(features):
        v = finite_or_null(f)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    return df.groupBy(*by).agg(*aggs)


def _stack(wide: DataFrame, features: Sequence[str], by: Sequence[str], cols: Sequence[str],
           prefixes: Sequence[str]) -> DataFrame:
    parts = ", ".join(
        f"'{f}', " + ", ".join(f"{p}{i}" for p in prefixes) for i, f in enumerate(features)
    )
    return wide.selectExpr(*by, f"stack({len(features)}, {parts}) AS (feature, {', '.join(cols)})")


def feature_profile(df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Per group and feature: n of finite values, their mean and sample standard deviation.

    NaN and infinities count as missing; mean is null when n = 0 and stddev when n < 2.
    One row per group and feature, including n = 0.
    """
    by = list(by)
    wide = _wide_profile(df, features, by)
    long = _stack(wide, features, by, ["n", "mean", "stddev"], ["n", "m", "s"])
    return long.select(*by, "feature", F.col("n").cast("bigint").alias("n"), "mean", "stddev")


def merge_profiles(stored: DataFrame, addition: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Combine two profiles of disjoint row sets into the profile of their union.

    n = n1 + n2, mean = (n1 m1 + n2 m2) / n and the sums of squared deviations add
    with a correction of d^2 n1 n2 / n, where d = m2 - m1.
    """
    keys = [*by, "feature"]
    a = stored.select(*keys, F.col("n").alias("n1"), F.col("mean").alias("m1"), F.col("stddev").alias("s1"))
    b = addition.select(*keys, F.col("n").alias("n2"), F.col("mean").alias("m2"), F.col("stddev").alias("s2"))
    j = a.join(b, keys, "full_outer")
    n1 = F.coalesce(F.col("n1"), F.lit(0)).cast("double")
    n2 = F.coalesce(F.col("n2"), F.lit(0)).cast("double")
    m1 = F.coalesce(F.col("m1"), F.lit(0.0))
    m2 = F.coalesce(F.col("m2"), F.lit(0.0))
    ss1 = F.when(n1 >= 2, F.col("s1") * F.col("s1") * (n1 - 1)).otherwise(F.lit(0.0))
    ss2 = F.when(n2 >= 2, F.col("s2") * F.col("s2") * (n2 - 1)).otherwise(F.lit(0.0))
    n = n1 + n2
    d = m2 - m1
    mean = F.when(n > 0, (m1 * n1 + m2 * n2) / n)
    ss = ss1 + ss2 + F.when(n > 0, d * d * n1 * n2 / n).otherwise(F.lit(0.0))
    stddev = F.when(n >= 2, F.sqrt(F.greatest(ss, F.lit(0.0)) / (n - 1)))
    return j.select(*by, "feature", n.cast("bigint").alias("n"), mean.alias("mean"), stddev.alias("stddev"))


def baseline_rows(observations: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Each production model's rows at or before its cut-off (the data of its training)."""
    c = broadcast_if_small(cutoffs.where(F.col("cutoff").isNotNull()).select("model_name", "run_id", "cutoff"))
    return observations.join(c, "model_name", "inner").where(F.col("event_ts") <= F.col("cutoff"))


def baseline_profile(observations: DataFrame, cutoffs: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Profile of each production model's baseline rows, one row per model with a cut-off and feature."""
    rows = baseline_rows(observations, cutoffs)
    prof = feature_profile(rows, features, by=("model_name",))
    grid = cutoffs.where(F.col("cutoff").isNotNull()).select(
        "model_name", "run_id", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    return grid.join(prof, ["model_name", "feature"], "left").select(
        "model_name", "run_id", "feature", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean", "stddev",
    )

