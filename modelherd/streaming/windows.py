"""Windowed monitoring streams: serving metrics per minute, and drift and accuracy per event day.

Serving metrics use a stateful windowed aggregation with a watermark of six hours
and a small margin (rows captured up to six hours late still count) and append output, so each
window is emitted once, when it can no longer change. When a bounded run reaches
the end of its input, the windows the watermark has not yet closed are computed
from the remaining rows and emitted as the closing output.

Drift and accuracy drop late rows by their own arrival delay (over one day), which
is a property of the row rather than of the stream. The stream's state holds the counts,
means and deviations of every model and day; a micro-batch updates those it touches and
publishes their new values under its batch folder, so its work does not grow with earlier
batches. The newest update of a window is its current value, and a replayed batch
overwrites only its own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelherd.functions.columns import MICROS_PER_DAY, all_finite, day_start, finite_or_null, utc_day
from modelherd.functions.metrics import regression_aggregates
from modelherd.operators import drift as drift_ops
from modelherd.operators import profiles, registry, serving
from modelherd.operators.monitoring import score_with
from modelherd.plans.monitor import Signals
from modelherd.session import fresh_dir
from modelherd.sources.sinks import materialize, table_exists, table_overwrite
from modelherd.sources.tables import FEATURES, INCOMING, LABEL
from modelherd.streaming.common import batch_folder, file_stream, run_available, source_of, state_for
from modelherd.streaming.scoring import LOG_COLUMNS, score_stream_to_log

LATE_AFTER = MICROS_PER_DAY
# Rows may be captured up to six hours after their timestamp; the margin keeps a row
# exactly six hours late clear of the watermark.
SERVING_WATERMARK = "6 hours 10 minutes"


def _log_schema(spark: SparkSession, log: str):
    return spark.read.parquet(log).schema


def stream_serving_metrics(spark: SparkSession, root: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-minute serving metrics over the inference log read as a stream."""
    state = out or fresh_dir(spark, "stream-serving")
    log = score_stream_to_log(spark, root, state, max_files_per_trigger)
    schema = _log_schema(spark, log)
    live = (spark.readStream.schema(schema).parquet(log)
            .withWatermark("ts", SERVING_WATERMARK))
    emitted = f"{state}/metrics"

    def write(batch: DataFrame, batch_id: int) -> None:
        table_overwrite(batch, batch_folder(emitted, batch_id))

    query = (serving.serving_metrics(live).writeStream.outputMode("append").foreachBatch(write)
             .option("checkpointLocation", f"{state}/_checkpoint_metrics")
             .trigger(availableNow=True).start())
    run_available(query)
    closed = (spark.read.parquet(emitted).drop("batch_id") if table_exists(spark, emitted)
              else spark.createDataFrame([], serving.serving_metrics(spark.read.parquet(log)).schema))
    # Closing output: the windows still open when the input ended, from the rows of those windows.
    open_from = closed.agg(F.max("window_end").alias("t")).collect()[0]["t"]
    rows = spark.read.parquet(log).select(*LOG_COLUMNS)
    if open_from is not None:
        rows = rows.where(F.col("ts") >= F.lit(open_from) - F.expr(f"INTERVAL {SERVING_WATERMARK}"))
    tail = serving.serving_metrics(rows).join(closed.select("model_name", "window_start"),
                                             ["model_name", "window_start"], "left_anti")
    table_overwrite(tail, f"{state}/metrics_closing")
    return closed.unionByName(spark.read.parquet(f"{state}/metrics_closing"))


def _current_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None, cutoffs: DataFrame) -> DataFrame:
    """Incoming rows, as a stream, of models with a cut-off, after it and at most one day late."""
    folder, glob = source_of(spark, root, "incoming")
    rows = file_stream(spark, folder, INCOMING, glob, max_files_per_trigger)
    on_time = (F.unix_micros("arrived_ts") - F.unix_micros("event_ts")) <= F.lit(LATE_AFTER)
    return (rows.join(cutoffs, "model_name", "inner")
            .where((F.col("event_ts") > F.col("cutoff")) & on_time)
            .withColumn("day", utc_day("event_ts")))


def _drift_rows(windows: DataFrame, baseline: DataFrame, threshold: float) -> DataFrame:
    """Drift of each window (model_name, day, n_rows and n, m, s of every feature) against its model's baseline."""
    keys = ["model_name", "day"]
    parts = ", ".join(f"'{f}', n{i}, m{i}, s{i}" for i, f in enumerate(FEATURES))
    current = windows.selectExpr(*keys, f"stack({len(FEATURES)}, {parts}) AS (feature, n, mean, stddev)")
    scores = drift_ops.score_drift(drift_ops.compare_profiles(baseline, current, keys), keys)
    out = windows.select(*keys, "n_rows").join(scores, keys, "left").select(
        "model_name", day_start("day").alias("window_start"), day_start(F.date_add("day", 1)).alias("window_end"), "n_rows",
        F.coalesce(F.col("drift_score"), F.lit(0.0)).alias("drift_score"),
        F.coalesce(F.col("features_used"), F.lit(0)).cast("int").alias("features_used"))
    return out.withColumn("drift", F.col("drift_score") > F.lit(threshold))


def _run_windows(windows: DataFrame, state: str, updates: str, publish: Callable[[DataFrame], DataFrame]) -> None:
    """Keep ``windows`` in the stream's state and publish those that each micro-batch changed."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = materialize(batch, batch_folder(f"{state}/changed", batch_id))  # the state is read and written once
        table_overwrite(publish(changed), batch_folder(updates, batch_id))

    run_available(windows.writeStream.outputMode("update").foreachBatch(apply)
                  .option("checkpointLocation", f"{state}/_checkpoint").trigger(availableNow=True).start())


def latest_updates(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row per key of a table of per-batch updates (``batch_id`` partitions)."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return newest.select(*keys, "r.*")


DRIFT_SCHEMA = ("model_name string, window_start timestamp, window_end timestamp, n_rows bigint, "
                "drift_score double, features_used int, drift boolean")
ACCURACY_SCHEMA = "model_name string, window_start timestamp, window_end timestamp, n bigint, rmse double, mae double"


def stream_drift_windows(spark: SparkSession, root: str, out: str | None = None,
                         max_files_per_trigger: int | None = None, threshold: float = 0.1) -> DataFrame:
    """Drift per model and event day of newly arriving rows against the stored baseline profile.

    The newest update of each window is its current drift.
    """
    s = Signals(spark, root)
    cutoffs = s.cutoffs.where(F.col("cutoff").isNotNull())
    state, cutoffs = state_for(out or fresh_dir(spark, "stream-drift"), cutoffs)
    if not table_exists(spark, f"{state}/baseline_profile/_SUCCESS"):
        table_overwrite(profiles.baseline_profile(s.t.observations, cutoffs), f"{state}/baseline_profile")
    baseline = spark.read.parquet(f"{state}/baseline_profile")
    stream = _current_stream(spark, root, max_files_per_trigger, cutoffs.select("model_name", "cutoff"))
    values = [finite_or_null(f) for f in FEATURES]
    windows = stream.groupBy("model_name", "day").agg(F.count(F.lit(1)).alias("n_rows"), *[
        a for i, v in enumerate(values) for a in (F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"))])
    _run_windows(windows, state, f"{state}/drift", lambda changed: _drift_rows(changed, baseline, threshold))
    return latest_updates(spark, f"{state}/drift", ["model_name", "window_start"], DRIFT_SCHEMA)


def stream_accuracy_windows(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """RMSE and MAE per production model and event day on newly labelled arriving rows.

    The newest update of each window is its current accuracy.
    """
    s = Signals(spark, root)
    models = (s.cutoffs.where(F.col("cutoff").isNotNull()).select("model_name", "cutoff")
              .join(registry.production_coefficients(s.t.versions, s.t.coefficients)
                    .select("model_name", "features", "weights", "intercept"), "model_name", "inner"))
    state, models = state_for(out or fresh_dir(spark, "stream-accuracy"), models)
    stream = _current_stream(spark, root, max_files_per_trigger, models.select("model_name", "cutoff"))
    scored = score_with(stream.where(all_finite([*FEATURES, LABEL])), models.drop("cutoff"))
    windows = scored.groupBy("model_name", "day").agg(*regression_aggregates(LABEL, "prediction"))
    _run_windows(windows, state, f"{state}/accuracy", lambda changed: changed.select(
        "model_name", day_start("day").alias("window_start"), day_start(F.date_add("day", 1)).alias("window_end"), "n", "rmse", "mae"))
    return latest_updates(spark, f"{state}/accuracy", ["model_name", "window_start"], ACCURACY_SCHEMA)
