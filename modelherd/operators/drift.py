"""Feature drift of new rows against a baseline profile, and the per-model drift score.

Drift of a feature compares two profiles: with baseline mean mb and sample
standard deviation sb, and current mc and sc,

    mean_shift = |mc - mb| / sb,  spread_shift = |sc - sb| / sb,  drift = (mean_shift + spread_shift) / 2

all null when sb is null or zero or sc is null. The score averages the non-null
drifts of a model (0.0 when there are none); the alert is strictly above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelherd.functions.columns import finite_or_null
from modelherd.sources.tables import FEATURES
from modelherd.operators.profiles import feature_profile

DEFAULT_DRIFT_THRESHOLD = 0.1


def compare_profiles(baseline: DataFrame, current: DataFrame, keys: Sequence[str] = ("model_name",)) -> DataFrame:
    """Join a baseline profile (model_name, feature, mean, stddev) to a current profile keyed by
    ``keys`` + feature, and add the three shift columns. Baseline rows without current rows
    are kept only when ``keys`` is just the model (their shifts are null)."""
    b = baseline.select("model_name", "feature", F.col("mean").alias("baseline_mean"),
                        F.col("stddev").alias("baseline_stddev"))
    c = current.select(*keys, "feature", F.col("mean").alias("current_mean"),
                       F.col("stddev").alias("current_stddev"))
    how = "left" if list(keys) == ["model_name"] else "inner"
    j = b.join(c, ["model_name", "feature"], how)
    sb, sc = F.col("baseline_stddev"), F.col("current_stddev")
    usable = sb.isNotNull() & (sb != 0) & sc.isNotNull()
    mean_shift = F.when(usable, F.try_divide(F.abs(F.col("current_mean") - F.col("baseline_mean")), sb))
    spread_shift = F.when(usable, F.try_divide(F.abs(sc - sb), sb))
    return j.select(*keys, "feature", "baseline_mean", "baseline_stddev", "current_mean", "current_stddev",
                    mean_shift.alias("mean_shift"), spread_shift.alias("spread_shift"),
                    ((mean_shift + spread_shift) / 2).alias("drift"))


def feature_drift(baseline: DataFrame, current_rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per model and feature: shift of the current rows' mean and spread against the baseline profile."""
    current = feature_profile(current_rows, features, by=("model_name",))
    return compare_profiles(baseline, current, ("model_name",))


def score_drift(drift: DataFrame, keys: Sequence[str] = ("model_name",)) -> DataFrame:
    """Average of the non-null feature drifts per key (0.0 when none) and how many were used."""
    return drift.groupBy(*keys).agg(
        F.coalesce(F.avg("drift"), F.lit(0.0)).alias("drift_score"),
        F.count("drift").cast("int").alias("features_used"),
    )


def drift_score(drift: DataFrame, thresholds: DataFrame | None = None,
                default_threshold: float = DEFAULT_DRIFT_THRESHOLD) -> DataFrame:
    """One score and alert per model; ``thresholds`` (model_name, drift_threshold) overrides the default."""
    scored = score_drift(drift)
    if thresholds is not None:
        scored = scored.join(thresholds.select("model_name", "drift_threshold"), "model_name", "left")
        threshold = F.coalesce(F.col("drift_threshold"), F.lit(default_threshold))
    else:
        threshold = F.lit(default_threshold)
    return scored.select("model_name", "drift_score", "features_used", threshold.alias("threshold"),
                         (F.col("drift_score") > threshold).alias("drift"))


def drift_by_window(baseline: DataFrame, rows: DataFrame, window_col: str,
                    features: Sequence[str] = FEATURES) -> DataFrame:
    """Drift score per model and window of ``rows`` (``window_col`` already computed), with n_rows.

    The row count rides along the per-window profile, so the rows are aggregated once.
    """
    keys = ["model_name", window_col]
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n_rows")]
    for i, f in enumerate(features):
        v = finite_or_null(f)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    parts = ", ".join(f"'{f}', n{i}, m{i}, s{i}" for i, f in enumerate(features))
    current = rows.groupBy(*keys).agg(*aggs).selectExpr(
        *keys, "n_rows", f"stack({len(features)}, {parts}) AS (feature, n, mean, stddev)")
    b = baseline.select("model_name", "feature", F.col("mean").alias("mb"), F.col("stddev").alias("sb"))
    j = current.join(b, ["model_name", "feature"], "left")
    sb, sc = F.col("sb"), F.col("stddev")
    usable = sb.isNotNull() & (sb != 0) & sc.isNotNull()
    drift = F.when(usable, (F.try_divide(F.abs(F.col("mean") - F.col("mb")), sb) + F.try_divide(F.abs(sc - sb), sb)) / 2)
    return j.groupBy(*keys).agg(
        F.max("n_rows").alias("n_rows"),
        F.coalesce(F.avg(drift), F.lit(0.0)).alias("drift_score"),
        F.count(drift).cast("int").alias("features_used"))
