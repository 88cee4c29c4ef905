"""Monitoring signals per model: new data, late rows, recent accuracy, degradation, age, settings
and the retraining decision that combines them.

Each signal is a small per-model table; they are joined on ``model_name``.
Fact tables (incoming rows) meet per-model tables only through joins on the
model, which Spark broadcasts when the per-model side is small and otherwise
splits skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelherd.functions.columns import (
    MICROS_PER_DAY, MICROS_PER_HOUR, all_finite, finite_or_null, hours_between, utc_day,
    weight_of, whole_days_between,
)
from modelherd.functions.columns import linear_prediction
from modelherd.functions.joins import broadcast_if_small
from modelherd.sources.tables import FEATURES, LABEL

DEFAULT_AS_OF = datetime(2026, 2, 1, tzinfo=timezone.utc)
DEFAULT_INTERVAL_DAYS = 7
DEFAULT_DRIFT_THRESHOLD = 0.1
DEFAULT_PERFORMANCE_THRESHOLD = 0.05


def as_of_literal(as_of: datetime | None) -> Column:
    when = as_of or DEFAULT_AS_OF
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    return F.lit(when).cast("timestamp")


def current_monitor_settings(settings: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Settings in force per model: its newest row, with nulls replaced by the defaults."""
    cols = [c for c in settings.columns if c != "model_name"]
    newest = (settings.groupBy("model_name")
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), "updated_ts").alias("s"))
              .select("model_name", "s.*"))
    default_features = F.array(*[F.lit(f) for f in features])
    return newest.select(
        "model_name", "updated_ts",
        F.coalesce(F.col("retrain_interval_days"), F.lit(DEFAULT_INTERVAL_DAYS)).cast("int").alias("retrain_interval_days"),
        F.coalesce(F.col("drift_threshold"), F.lit(DEFAULT_DRIFT_THRESHOLD)).alias("drift_threshold"),
        F.coalesce(F.col("performance_threshold"), F.lit(DEFAULT_PERFORMANCE_THRESHOLD)).alias("performance_threshold"),
        F.coalesce(F.col("features"), default_features).alias("features"),
        "label",
        F.lower(F.regexp_replace(F.col("output_format"), r"^\s+|\s+$", "")).alias("output_format"),
        "enabled",
    )


def with_cutoff(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Attach each row's model cut-off (null when the model has no production training time)."""
    return rows.join(broadcast_if_small(cutoffs.select("model_name", "cutoff")), "model_name", "left")


def is_new(event_col: str = "event_ts") -> Column:
    """A row is new when its model has no cut-off or its event is strictly after it."""
    return F.col("cutoff").isNull() | (F.col(event_col) > F.col("cutoff"))


def new_records(incoming: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Incoming rows newer than their model's production training (all rows when there is none)."""
    return with_cutoff(incoming, cutoffs).where(is_new()).select(*incoming.columns)


def new_data_check(incoming: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per model in incoming: the number of new rows and whether there are any."""
    counted = (with_cutoff(incoming, cutoffs).groupBy("model_name")
               .agg(F.count_if(is_new()).cast("bigint").alias("new_rows")))
    return counted.select("model_name", "new_rows", (F.col("new_rows") > 0).alias("has_new_data"))


def late_rows_report(incoming: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Rows that landed after the cut-off but describe earlier events; monitoring never counts them."""
    c = broadcast_if_small(cutoffs.where(F.col("cutoff").isNotNull()).select("model_name", "cutoff"))
    late = (incoming.join(c, "model_name", "inner")
            .where((F.col("arrived_ts") > F.col("cutoff")) & (F.col("event_ts") <= F.col("cutoff"))))
    return late.groupBy("model_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        F.min("event_ts").alias("earliest_event_ts"),
        F.max(hours_between("event_ts", "arrived_ts")).alias("max_delay_hours"),
    )


def score_with(df: DataFrame, coefs: DataFrame, features: Sequence[str] = FEATURES,
               out: str = "prediction") -> DataFrame:
    """Join per-model coefficients (model_name, features, weights, intercept) and add the prediction."""
    c = coefs.select("model_name", *[weight_of("features", "weights", f).alias(f"__w_{f}") for f in features],
                     F.col("intercept").alias("__b"), *[x for x in coefs.columns if x == "version"])
    j = df.join(broadcast_if_small(c), "model_name", "inner")
    pred = linear_prediction("__b", {f: f"__w_{f}" for f in features}, {f: f for f in features})
    return j.withColumn(out, pred).drop("__b", *[f"__w_{f}" for f in features])


def recent_performance(incoming: DataFrame, prod: DataFrame, coefs: DataFrame,
                       features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """RMSE of each production model on labelled rows newer than its training.

    ``prod`` has model_name and cutoff; ``coefs`` the production coefficients. One row
    per model with both, including n = 0.
    """
    models = (prod.where(F.col("cutoff").isNotNull()).select("model_name", "cutoff")
              .join(coefs.select("model_name", "version", "features", "weights", "intercept"), "model_name", "inner"))
    rows = (incoming.where(all_finite([*features, label]))
            .join(broadcast_if_small(models.select("model_name", "cutoff")), "model_name", "inner")
            .where(F.col("event_ts") > F.col("cutoff")))
    scored = score_with(rows, models.drop("cutoff", "version"), features)
    e = F.col(label) - F.col("prediction")
    agg = scored.groupBy("model_name").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("recent_rmse"))
    return models.select("model_name", "version").join(agg, "model_name", "left").select(
        "model_name", "version", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "recent_rmse",
    )


def incoming_summary(incoming: DataFrame, cutoffs: DataFrame, coefs: DataFrame,
                     features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """One pass over incoming rows giving, per model, what three monitoring signals need.

    ``cutoffs`` holds (model_name, cutoff) and ``coefs`` the production coefficients.
    Per model: ``new_rows`` (no cut-off, or event after it), the profile of each
    feature over rows after a non-null cut-off (``n_i``, ``m_i``, ``s_i``), and the
    squared-error sum and count of those rows that are labelled and finite, scored
    with the production coefficients (``recent_n``, ``recent_sse``).
    """
    c = cutoffs.select("model_name", "cutoff").join(
        coefs.select("model_name", *[weight_of("features", "weights", f).alias(f"__w_{f}") for f in features],
                     F.col("intercept").alias("__b")), "model_name", "left")
    j = incoming.join(broadcast_if_small(c), "model_name", "left")
    after = F.col("cutoff").isNotNull() & (F.col("event_ts") > F.col("cutoff"))
    pred = linear_prediction("__b", {f: f"__w_{f}" for f in features}, {f: f for f in features})
    scorable = after & F.col("__b").isNotNull() & all_finite([*features, label])
    err = F.when(scorable, F.col(label) - pred)
    aggs = [F.count_if(is_new()).cast("bigint").alias("new_rows"),
            F.count(err).cast("bigint").alias("recent_n"), F.sum(err * err).alias("recent_sse")]
    for i, f in enumerate(features):
        v = F.when(after, finite_or_null(f))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    return j.groupBy("model_name").agg(*aggs)


def summary_profile(summary: DataFrame, cutoffs: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The current-rows profile (model_name, feature, n, mean, stddev) of models with a cut-off."""
    parts = ", ".join(f"'{f}', n{i}, m{i}, s{i}" for i, f in enumerate(features))
    models = cutoffs.where(F.col("cutoff").isNotNull()).select("model_name")
    return summary.join(models, "model_name", "left_semi").selectExpr(
        "model_name", f"stack({len(features)}, {parts}) AS (feature, n, mean, stddev)")


def arrival_delay_report(incoming: DataFrame) -> DataFrame:
    """Per model and UTC landing day: rows by arrival delay (arrived_ts - event_ts) in the
    buckets up to an hour, up to a day, up to a week and later, and the largest delay in hours."""
    delay = F.unix_micros("arrived_ts") - F.unix_micros("event_ts")
    hour, day = F.lit(MICROS_PER_HOUR), F.lit(MICROS_PER_DAY)
    return incoming.groupBy("model_name", utc_day("arrived_ts").alias("landing_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(delay <= hour).cast("bigint").alias("within_hour"),
        F.count_if((delay > hour) & (delay <= day)).cast("bigint").alias("within_day"),
        F.count_if((delay > day) & (delay <= day * 7)).cast("bigint").alias("within_week"),
        F.count_if(delay > day * 7).cast("bigint").alias("later"),
        F.max(hours_between("event_ts", "arrived_ts")).alias("max_delay_hours"),
    )


def label_coverage(incoming: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Per model and UTC event day: rows, rows with a label, rows usable for accuracy (label and
    features all finite) and the labelled share."""
    return incoming.groupBy("model_name", utc_day("event_ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(label).cast("bigint").alias("labelled"),
        F.count_if(all_finite([*features, label])).cast("bigint").alias("usable"),
    ).withColumn("labelled_share", F.col("labelled") / F.col("rows"))


def degradation_columns(prod_version: Column, baseline: Column, recent: Column, threshold: Column):
    """(degradation, degraded): relative RMSE rise and the flag.

    True without a production version; false when either RMSE is missing or zero;
    otherwise strictly above the threshold.
    """
    degradation = F.when(baseline != 0, F.try_divide(recent - baseline, baseline))
    degraded = (F.when(prod_version.isNull(), F.lit(True))
                .when(baseline.isNull() | recent.isNull() | (baseline == 0) | (recent == 0), F.lit(False))
                .otherwise(degradation > threshold))
    return degradation, degraded


def due_columns(last_trained: Column, interval: Column, as_of: datetime | None = None):
    """(age_days, due): whole days since training and whether the interval has passed (true if never trained)."""
    age = whole_days_between(last_trained, as_of_literal(as_of))
    due = F.when(last_trained.isNull(), F.lit(True)).otherwise(age >= interval)
    return age, due


def decision_columns(has_new_data: Column, drift: Column, degraded: Column, due: Column):
    """(retrain, reasons): new data is required; reasons list the true signals in a fixed order."""
    reasons = F.array_compact(F.array(
        F.when(drift, F.lit("drift")),
        F.when(degraded, F.lit("degradation")),
        F.when(due, F.lit("schedule")),
    ))
    return has_new_data & (drift | degraded | due), reasons


def _with_settings(base: DataFrame, settings: DataFrame | None) -> DataFrame:
    if settings is None:
        return (base.withColumn("performance_threshold", F.lit(None).cast("double"))
                .withColumn("retrain_interval_days", F.lit(None).cast("int")))
    return base.join(settings.select("model_name", "performance_threshold", "retrain_interval_days"),
                     "model_name", "left")


def _perf_threshold() -> Column:
    return F.coalesce(F.col("performance_threshold"), F.lit(DEFAULT_PERFORMANCE_THRESHOLD))


def _interval() -> Column:
    return F.coalesce(F.col("retrain_interval_days"), F.lit(DEFAULT_INTERVAL_DAYS)).cast("int")


def performance_degradation(models: DataFrame, prod: DataFrame, recent: DataFrame,
                            settings: DataFrame | None = None) -> DataFrame:
    """Relative rise of recent RMSE over the RMSE recorded at training, and the degraded flag."""
    base = models.select("model_name").distinct().join(
        prod.select("model_name", F.col("version").alias("prod_version"), F.col("rmse").alias("baseline_rmse")),
        "model_name", "left").join(recent.select("model_name", "recent_rmse"), "model_name", "left")
    base = _with_settings(base, settings)
    degradation, degraded = degradation_columns(F.col("prod_version"), F.col("baseline_rmse"), F.col("recent_rmse"),
                                                _perf_threshold())
    return base.select("model_name", "baseline_rmse", "recent_rmse", degradation.alias("degradation"),
                       _perf_threshold().alias("threshold"), degraded.alias("degraded"))


def retrain_due(models: DataFrame, prod: DataFrame, settings: DataFrame | None = None,
                as_of: datetime | None = None) -> DataFrame:
    """Whole days since each model's production training and whether scheduled retraining is due."""
    base = models.select("model_name").distinct().join(
        prod.select("model_name", F.col("trained_at").alias("last_trained")), "model_name", "left")
    base = _with_settings(base, settings)
    age, due = due_columns(F.col("last_trained"), _interval(), as_of)
    return base.select("model_name", "last_trained", age.alias("age_days"), _interval().alias("interval_days"),
                       due.alias("due"))


def monitor_frame(models: DataFrame, prod: DataFrame, settings: DataFrame | None, new_data: DataFrame,
                  drift: DataFrame, recent: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Every monitoring signal of every model in ``models``, joined once.

    Columns: model_name, production_version, baseline_rmse, recent_rmse, degradation,
    degraded, last_trained, age_days, interval_days, due, has_new_data, new_rows,
    drift_score, drift, retrain, reasons. Each per-model input is joined exactly once,
    so queries that report several signals share one plan.
    """
    base = (models.select("model_name").distinct()
            .join(prod.select("model_name", F.col("version").alias("production_version"),
                              F.col("rmse").alias("baseline_rmse"), F.col("trained_at").alias("last_trained")),
                  "model_name", "left")
            .join(recent.select("model_name", "recent_rmse"), "model_name", "left")
            .join(new_data.select("model_name", "new_rows", "has_new_data"), "model_name", "left")
            .join(drift.select("model_name", "drift_score", F.col("drift").alias("drift_flag")), "model_name", "left"))
    base = _with_settings(base, settings)
    degradation, degraded = degradation_columns(F.col("production_version"), F.col("baseline_rmse"),
                                                F.col("recent_rmse"), _perf_threshold())
    age, due = due_columns(F.col("last_trained"), _interval(), as_of)
    framed = base.select(
        "model_name", "production_version", "baseline_rmse", "recent_rmse", degradation.alias("degradation"),
        degraded.alias("degraded"), "last_trained", age.alias("age_days"), _interval().alias("interval_days"),
        due.alias("due"), F.coalesce(F.col("has_new_data"), F.lit(False)).alias("has_new_data"),
        F.coalesce(F.col("new_rows"), F.lit(0)).cast("bigint").alias("new_rows"), "drift_score",
        F.coalesce(F.col("drift_flag"), F.lit(False)).alias("drift"))
    retrain, reasons = decision_columns(F.col("has_new_data"), F.col("drift"), F.col("degraded"), F.col("due"))
    return framed.withColumn("retrain", retrain).withColumn("reasons", reasons)


def retrain_decision(models: DataFrame, new_data: DataFrame, drift: DataFrame, degradation: DataFrame,
                     due: DataFrame) -> DataFrame:
    """retrain = has_new_data and (drift or degraded or due); reasons lists the true signals."""
    j = (models.select("model_name").distinct()
         .join(new_data.select("model_name", "has_new_data"), "model_name", "left")
         .join(drift.select("model_name", "drift"), "model_name", "left")
         .join(degradation.select("model_name", "degraded"), "model_name", "left")
         .join(due.select("model_name", "due"), "model_name", "left"))
    flags = {k: F.coalesce(F.col(k), F.lit(False)) for k in ("has_new_data", "drift", "degraded", "due")}
    retrain, reasons = decision_columns(flags["has_new_data"], flags["drift"], flags["degraded"], flags["due"])
    return j.select("model_name", *[flags[k].alias(k) for k in ("has_new_data", "drift", "degraded", "due")],
                    retrain.alias("retrain"), reasons.alias("reasons"))
