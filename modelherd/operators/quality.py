"""Validation, de-duplication and upserts of labelled rows.

Everything groups by ``obs_id`` with algebraic or min/max aggregates, so copies of
one id are merged map-side before the shuffle and a hot id cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelherd.functions.columns import all_finite, any_null, finite_or_null, normalise_label
from modelherd.sources.tables import FEATURES, LABEL

MISSING_FEATURE = "missing_feature"
NON_FINITE_FEATURE = "non_finite_feature"


def rejection_reason(features: Sequence[str] = FEATURES):
    """The first failing check of a row: a null feature, else a NaN or infinite one; null when valid."""
    return (F.when(any_null(features), F.lit(MISSING_FEATURE))
            .when(~all_finite(features), F.lit(NON_FINITE_FEATURE)))


def quarantine_rows(incoming: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Incoming rows that fail validation, unchanged, with the reason. A null target is allowed."""
    return incoming.withColumn("reason", rejection_reason(features)).where(F.col("reason").isNotNull())


def good_rows(incoming: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features are all present and finite."""
    return incoming.where(all_finite(features))


def clean_observations(observations: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Training-ready rows: valid, copies collapsed, conflicting ids dropped, segment normalised.

    One aggregation by obs_id keeps one whole row and the smallest and largest row hash; an
    id whose two hashes differ had copies that disagree and is dropped. The id comes from
    the grouping, so a later filter on it or on its split runs before the shuffle.
    """
    cols = observations.columns
    rest = [c for c in cols if c != "obs_id"]
    # A hash skips nulls, so which columns are null is hashed too.
    digest = F.xxhash64(*rest, *[F.col(c).isNull() for c in rest])
    valid = observations.where(all_finite([*features, label])).withColumn("row_hash", digest)
    per_id = valid.groupBy("obs_id").agg(
        F.min(F.struct(*rest)).alias("row"), F.min("row_hash").alias("lo"), F.max("row_hash").alias("hi"))
    kept = per_id.where(F.col("lo") == F.col("hi")).select("obs_id", "row.*")
    return kept.withColumn("segment", normalise_label("segment")).select(*cols)


def conflicting_duplicates(observations: DataFrame, label: str = LABEL) -> DataFrame:
    """Ids recorded more than once with different values, with counts and the target range.

    Versions are found by grouping on every column (Spark groups null with null and
    NaN with NaN); the second aggregation then works on one row per version.
    """
    cols = observations.columns
    versions = observations.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("obs_id")
            .agg(F.sum("copies").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("n_versions"),
                 F.min(finite_or_null(label)).alias("min_target"),
                 F.max(finite_or_null(label)).alias("max_target"),
                 F.array_sort(F.collect_set("model_name")).alias("model_names"))
            .where(F.col("n_versions") >= 2))


def _winner_order(rows: DataFrame, features: Sequence[str], label: str):
    """Order in which an upsert wins: later arrival, then greater target (null lowest), then the row."""
    rest = [c for c in ["model_name", *features, "event_ts"] if c in rows.columns]
    return F.struct(F.col("arrived_ts"), F.col(label), *[F.col(c) for c in rest])


def upsert_winners(candidates: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """One row per obs_id: the candidate with the latest arrival (ties: greater target, then the row)."""
    order = _winner_order(candidates, features, label)
    best = candidates.groupBy("obs_id").agg(F.max(order).alias("w"))
    return best.select(
        "obs_id", F.col("w.model_name").alias("model_name"),
        *[F.col(f"w.{f}").alias(f) for f in features],
        F.col(f"w.{label}").alias(label), F.col("w.event_ts").alias("event_ts"),
        F.col("w.arrived_ts").alias("arrived_ts"),
    )


def merge_upserts(observations: DataFrame, incoming: DataFrame, features: Sequence[str] = FEATURES,
                  label: str = LABEL) -> DataFrame:
    """Apply good incoming rows to observations as upserts by obs_id, the latest arrival winning.

    ``observations`` may already carry an ``arrived_ts`` column from an earlier merge;
    such rows compete with the new ones, so merging in several batches gives the same
    table as merging once, and a rerun with the same rows changes nothing.

    Result: observation rows (copies collapsed) whose id has no winner, with null
    ``arrived_ts``, plus one row per winner carrying the smallest non-null segment of
    the rows it replaces.
    """
    obs = observations
    if "arrived_ts" not in obs.columns:
        obs = obs.withColumn("arrived_ts", F.lit(None).cast("timestamp"))
    cols = ["obs_id", "model_name", "segment", *features, label, "event_ts", "arrived_ts"]
    obs = obs.select(*cols).distinct()
    fresh = good_rows(incoming, features).select("obs_id", "model_name", *features, label, "event_ts", "arrived_ts")
    earlier = obs.where(F.col("arrived_ts").isNotNull()).drop("segment")
    winners = upsert_winners(fresh.unionByName(earlier), features, label)
    segments = obs.groupBy("obs_id").agg(F.min("segment").alias("segment"))
    untouched = obs.join(winners.select("obs_id"), "obs_id", "left_anti")
    replaced = winners.join(segments, "obs_id", "left")
    return untouched.select(*cols).unionByName(replaced.select(*cols))


def feature_quality_summary(observations: DataFrame, columns: Sequence[str] = (*FEATURES, LABEL),
                            by: str = "model_name") -> DataFrame:
    """Per group and numeric column: row, null, NaN and infinite counts and the finite range.

    All columns are summarised in one aggregation; the wide result is then turned
    into one row per column with ``stack``, which needs no further shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"nul{i}"),
            F.count_if(v.isNotNull() & F.isnan(v)).alias(f"nan{i}"),
            F.count_if(v.isin(float("inf"), float("-inf"))).alias(f"inf{i}"),
            F.min(finite_or_null(v)).alias(f"lo{i}"),
            F.max(finite_or_null(v)).alias(f"hi{i}"),
        ]
    wide = observations.groupBy(by).agg(*aggs)
    parts = ", ".join(f"'{c}', nul{i}, nan{i}, inf{i}, lo{i}, hi{i}" for i, c in enumerate(columns))
    return wide.selectExpr(
        by, "n_rows",
        f"stack({len(columns)}, {parts}) AS (column_name, n_null, n_nan, n_infinite, min_value, max_value)",
    ).select(
        by, "column_name", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_null").cast("bigint").alias("n_null"), F.col("n_nan").cast("bigint").alias("n_nan"),
        F.col("n_infinite").cast("bigint").alias("n_infinite"), "min_value", "max_value",
    )


def is_valid_labelled(features: Sequence[str] = FEATURES, label: str = LABEL):
    """Features and label all present and finite."""
    return all_finite([*features, label])
