"""Monitoring queries: new data, late rows, profiles, drift, accuracy, age, settings and the
retraining decision, for every model at once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelherd.functions.columns import utc_day
from modelherd.functions.joins import broadcast_if_small
from modelherd.operators import drift as drift_ops
from modelherd.operators import monitoring, profiles, registry
from modelherd.session import fresh_dir
from modelherd.sources.sinks import materialize
from modelherd.sources.tables import FEATURES, Tables


class Signals:
    """The per-model tables that monitoring queries share, built lazily from one folder (or from ``tables``)."""

    def __init__(self, spark: SparkSession, root: str, tables: Tables | None = None):
        self.spark = spark
        self.t = tables or Tables(spark, root)

    @property
    def prod(self) -> DataFrame:
        """model_name, version, run_id, cutoff (training_ts), rmse, trained_at of production versions."""
        return registry.production_runs(self.t.versions, self.t.runs)

    @property
    def cutoffs(self) -> DataFrame:
        return self.prod.select("model_name", "run_id", "cutoff")

    @property
    def settings(self) -> DataFrame:
        return monitoring.current_monitor_settings(self.t.monitor_settings)

    @property
    def prod_coefs(self) -> DataFrame:
        return registry.production_coefficients(self.t.versions, self.t.coefficients)

    def baseline(self) -> DataFrame:
        return profiles.baseline_profile(self.t.observations, self.cutoffs)

    def current_rows(self, only_new: bool = True) -> DataFrame:
        """Incoming rows of models with a cut-off: those after it, or all of them with
        ``only_new=False`` (drift of the whole incoming table, new or not)."""
        c = broadcast_if_small(self.cutoffs.where(F.col("cutoff").isNotNull()).select("model_name", "cutoff"))
        rows = self.t.incoming.join(c, "model_name", "inner")
        return rows.where(F.col("event_ts") > F.col("cutoff")) if only_new else rows

    def feature_drift(self, only_new: bool = True) -> DataFrame:
        return drift_ops.feature_drift(self.baseline(), self.current_rows(only_new))

    def drift_score(self, only_new: bool = True) -> DataFrame:
        return drift_ops.drift_score(self.feature_drift(only_new), self.settings)

    def new_data(self) -> DataFrame:
        return monitoring.new_data_check(self.t.incoming, self.cutoffs)

    def recent(self) -> DataFrame:
        return monitoring.recent_performance(self.t.incoming, self.prod, self.prod_coefs)

    def degradation(self) -> DataFrame:
        return monitoring.performance_degradation(self.t.runs, self.prod, self.recent(), self.settings)

    def due(self, as_of: datetime | None = None) -> DataFrame:
        return monitoring.retrain_due(self.t.runs, self.prod, self.settings, as_of)

    def frame(self, as_of: datetime | None = None) -> DataFrame:
        """All signals of every model in runs (see ``monitor_frame``).

        Incoming rows are read once: one aggregation per model yields the new-row
        count, the current profile for drift and the recent squared errors. That
        per-model summary and the production lookup are written once to the shared
        folder, so every signal reads the same small tables instead of recomputing them.
        """
        scratch = fresh_dir(self.spark, "signals")
        prod = materialize(self.prod, f"{scratch}/production")
        cutoffs = prod.select("model_name", "run_id", "cutoff")
        coefs = self.prod_coefs
        summary = materialize(monitoring.incoming_summary(self.t.incoming, cutoffs, coefs), f"{scratch}/incoming")
        settings = self.settings
        new_data = summary.select("model_name", "new_rows", (F.col("new_rows") > 0).alias("has_new_data"))
        current = monitoring.summary_profile(summary, cutoffs)
        baseline = profiles.baseline_profile(self.t.observations, cutoffs)
        drift = drift_ops.drift_score(drift_ops.compare_profiles(baseline, current), settings)
        models = cutoffs.where(F.col("cutoff").isNotNull()).select("model_name").join(
            coefs.select("model_name"), "model_name", "inner")
        recent = models.join(summary, "model_name", "left").select(
            "model_name", F.when(F.col("recent_n") > 0, F.sqrt(F.col("recent_sse") / F.col("recent_n"))).alias("recent_rmse"))
        return monitoring.monitor_frame(self.t.runs, prod, settings, new_data, drift, recent, as_of)

    def decision(self, as_of: datetime | None = None) -> DataFrame:
        return self.frame(as_of).select("model_name", "has_new_data", "drift", "degraded", "due", "retrain",
                                        "reasons")


def new_records(spark: SparkSession, root: str) -> DataFrame:
    """Incoming rows newer than their model's production training (all rows without one)."""
    s = Signals(spark, root)
    return monitoring.new_records(s.t.incoming, s.cutoffs)


def new_data_check(spark: SparkSession, root: str) -> DataFrame:
    """Per model: count of new incoming rows and whether there are any."""
    return Signals(spark, root).new_data()


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model: rows that landed after its training but describe earlier events."""
    s = Signals(spark, root)
    return monitoring.late_rows_report(s.t.incoming, s.cutoffs)


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample standard deviation of each feature per model."""
    return profiles.feature_profile(Tables(spark, root).observations)


def profile_incremental_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Update a stored profile with the incoming rows without reading the rows it was built from.

    The observations profile is stored first; the update then reads only that stored
    profile and the incoming rows, and the updated profile is stored next to it.
    """
    t = Tables(spark, root)
    folder = out or fresh_dir(spark, "profile")
    stored = materialize(profiles.feature_profile(t.observations), f"{folder}/profile")
    addition = profiles.feature_profile(t.incoming)
    return materialize(profiles.merge_profiles(stored, addition), f"{folder}/profile_updated")


def baseline_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each production model's training-time rows (one folder per run) and their profile."""
    s = Signals(spark, root)
    folder = out or fresh_dir(spark, "baseline")
    rows = profiles.baseline_rows(s.t.observations, s.cutoffs).drop("cutoff")
    stored_rows = materialize(rows, f"{folder}/rows", partition_by=["run_id"])
    prof = profiles.feature_profile(stored_rows, FEATURES, by=("model_name", "run_id"))
    grid = s.cutoffs.where(F.col("cutoff").isNotNull()).select(
        "model_name", "run_id", F.explode(F.array(*[F.lit(f) for f in FEATURES])).alias("feature"))
    full = grid.join(prof, ["model_name", "run_id", "feature"], "left").select(
        "model_name", "run_id", "feature", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean", "stddev")
    return materialize(full, f"{folder}/profile", partition_by=["run_id"], few_rows=True).select(
        "model_name", "run_id", "feature", "n", "mean", "stddev")


def feature_drift(spark: SparkSession, root: str, only_new: bool = True) -> DataFrame:
    """Per model and feature: shift of new rows' mean and spread against the training baseline
    (of all incoming rows with ``only_new=False``)."""
    return Signals(spark, root).feature_drift(only_new)


def drift_score(spark: SparkSession, root: str, only_new: bool = True) -> DataFrame:
    """One drift score and alert per model (over all incoming rows with ``only_new=False``)."""
    return Signals(spark, root).drift_score(only_new)


def daily_drift_trend(spark: SparkSession, root: str) -> DataFrame:
    """Drift score of each model's incoming rows per UTC event day against its baseline."""
    s = Signals(spark, root)
    models = broadcast_if_small(s.cutoffs.where(F.col("cutoff").isNotNull()).select("model_name"))
    rows = s.t.incoming.join(models, "model_name", "left_semi").withColumn("day", utc_day("event_ts"))
    out = drift_ops.drift_by_window(s.baseline(), rows, "day")
    return out.select("model_name", "day", "n_rows", "drift_score", "features_used")


def recent_performance(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of each production model on labelled rows newer than its training."""
    return Signals(spark, root).recent()


def performance_degradation(spark: SparkSession, root: str) -> DataFrame:
    """Relative rise of recent RMSE over training RMSE, and the degraded flag."""
    return Signals(spark, root).degradation()


def retrain_due(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Age in whole days of each model's production training and whether retraining is due."""
    return Signals(spark, root).due(as_of)


def retrain_decision(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """New data, drift, degradation and age combined into one retraining decision per model."""
    return Signals(spark, root).decision(as_of)


def current_monitor_settings(spark: SparkSession, root: str) -> DataFrame:
    """Monitoring settings in force per model, with defaults filled in."""
    return Signals(spark, root).settings


def arrival_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model and landing day: how late incoming rows land after their events, in buckets."""
    return monitoring.arrival_delay_report(Tables(spark, root).incoming)


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per model and event day: how many incoming rows carry a label and can be scored for accuracy."""
    return monitoring.label_coverage(Tables(spark, root).incoming)
