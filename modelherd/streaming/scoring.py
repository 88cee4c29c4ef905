"""Scoring captured requests as they arrive, in place of a real-time endpoint.

Versions can be added and traffic can move while the stream runs: every micro-batch reads the stored
coefficients anew, and routes as snapshots with the time from which each holds. The log is partitioned by date
and, below that, by micro-batch. A batch leaves out the request ids that earlier batches wrote
for its own dates: a copy carries the timestamp of the first capture, so it is recognised
whenever it comes, at the cost of reading the ids of a few dates. A replayed batch overwrites its
own folders, so no request is written twice, and no row is ever dropped for arriving late.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelherd.functions.columns import utc_day, weight_of
from modelherd.functions.joins import broadcast_if_small
from modelherd.operators import serving
from modelherd.session import fresh_dir
from modelherd.sources.registry_store import RegistryStore, open_registry
from modelherd.sources.sinks import append_new, table_exists, table_overwrite
from modelherd.sources.tables import FEATURES, REQUESTS, Tables
from modelherd.streaming.common import file_stream, run_available, source_of

LOG_COLUMNS = ["request_id", "model_name", "ts", "date", "target", "version", "status", "error", "predictions",
               "latency_ms"]
ONCE = {"availableNow": True}
CONTINUOUS = {"processingTime": "1 second"}
ROUTE_CHANGE = datetime(2026, 1, 16, tzinfo=timezone.utc)


def set_routes(spark: SparkSession, state: str, routes: DataFrame, versions: DataFrame, since: datetime | None = None) -> None:
    """Store the routes that hold for requests from ``since`` on, or from the start.

    A running stream reads the snapshots anew in each micro-batch. Requests that were served
    before a snapshot was stored keep the answer they got.
    """
    start = 0 if since is None else int(since.timestamp() * 1_000_000)
    table_overwrite(serving.resolved_routes(routes, versions), f"{state}/config/routes/since={start}")


def add_versions(spark: SparkSession, state: str, versions: DataFrame, coefficients: DataFrame) -> None:
    """Let a stream, running or not, answer with these versions too; those it knows stay as they are."""
    append_new(spark, serving.version_coefficients(versions, coefficients), f"{state}/config/coefficients", ["model_name", "version"])


def freeze_serving_config(spark: SparkSession, root: str, state: str) -> None:
    """Resolve the first routes and the coefficients of every version and store them for the stream."""
    t = Tables(spark, root)
    set_routes(spark, state, t.routes, t.versions)
    add_versions(spark, state, t.versions, t.coefficients)


def _not_served(rows: DataFrame, log: str, batch_id: int) -> DataFrame:
    """One row per request id that no earlier batch wrote for the dates of these rows."""
    spark = rows.sparkSession
    dates = [r.date for r in rows.select(utc_day("ts").alias("date")).distinct().collect()]
    folders = [f"{log}/date={date or '__HIVE_DEFAULT_PARTITION__'}" for date in dates]
    folders = [folder for folder in folders if table_exists(spark, folder)]
    distinct = rows.dropDuplicates(["request_id"])
    if not folders:
        return distinct
    served = spark.read.schema("request_id bigint, date date, batch_id bigint").option("basePath", log).parquet(*folders)
    return distinct.join(served.where(F.col("batch_id") < batch_id).select("request_id"), "request_id", "left_anti")


def _serve(rows: DataFrame, state: str) -> DataFrame:
    """Route and score each row with the routes of its time."""
    spark = rows.sparkSession
    coefs = spark.read.parquet(f"{state}/config/coefficients")
    routes = spark.read.parquet(f"{state}/config/routes")
    starts = sorted(int(r.since) for r in routes.select("since").distinct().collect())
    place = sum((F.coalesce(F.unix_micros("ts") >= since, F.lit(False)).cast("int") for since in starts[1:]), F.lit(0))
    parts = [serving.serve_with(rows.where(place == k), routes.where(F.col("since") == since).drop("since"), coefs)
             for k, since in enumerate(starts)]
    return reduce(DataFrame.unionByName, parts)


def start_scoring(requests: DataFrame, state: str, log: str, trigger: dict | None = None, serve: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start the scoring stream with the stored routes and coefficients of ``state``, or with the answers of ``serve``.

    ``trigger`` holds the arguments of Spark's stream trigger: ``ONCE`` (default) ends with the
    rows that are there, ``CONTINUOUS`` keeps serving what lands until the query is stopped.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = _not_served(batch.select(*REQUESTS.fieldNames()), log, batch_id)
        answered = serve(rows) if serve else _serve(rows, state)
        (answered.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id").parquet(log))

    return (requests.writeStream.foreachBatch(apply)
            .option("checkpointLocation", f"{state}/_checkpoint_scoring")
            .trigger(**(trigger or ONCE)).start())


def _serve_latest(rows: DataFrame, store: RegistryStore) -> DataFrame:
    """Score each row with its model's highest version that had been trained by then, as the registry now stands.

    A model's versions are few, so each row meets them all at once and keeps the one of its time.
    """
    now = store.latest()
    since = now.runs.where("training_ts is not null").select("run_id", F.col("training_ts").alias("since"))
    trained = now.versions.join(since, "run_id").join(now.coefficients.select("run_id", "features", "weights", "intercept"), "run_id", "left")
    weights = {f"w_{f}": weight_of("features", "weights", f) for f in FEATURES}
    known = trained.groupBy("model_name").agg(F.collect_list(F.struct("version", "since", "intercept", *[w.alias(name) for name, w in weights.items()])).alias("known"))
    fitting = F.array_max(F.filter("known", lambda v: v["since"] <= F.col("ts")))
    chosen = rows.join(broadcast_if_small(known), "model_name", "left").withColumn("fit", fitting)
    return serving.answer(chosen.select(*rows.columns, F.lit("latest").alias("target"), "fit.version", "fit.intercept", *[f"fit.{name}" for name in weights]))


def start_latest_endpoint(spark: SparkSession, root: str, state: str, store: RegistryStore, max_files_per_trigger: int | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Serve the requests that land in ``root`` with each model's latest version, taking up versions as ``store`` gets them."""
    folder, glob = source_of(spark, root, "requests")
    stream = file_stream(spark, folder, REQUESTS, glob, max_files_per_trigger)
    return start_scoring(stream, state, f"{state}/inference_log", trigger or CONTINUOUS, lambda rows: _serve_latest(rows, store))


def stream_latest_endpoint(spark: SparkSession, root: str, out: str | None = None, registry_path: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Serve requests as they arrive, each by the latest version that existed at its time."""
    state = out or fresh_dir(spark, "latest-endpoint")
    store, _ = open_registry(spark, root, registry_path or f"{state}/registry")
    query = start_latest_endpoint(spark, root, state, store, max_files_per_trigger)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_log(spark, f"{state}/inference_log").select("request_id", "model_name", "ts", "version", "status", "error", "predictions")


def read_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.parquet(log).select(*LOG_COLUMNS)


def score_stream_to_log(spark: SparkSession, root: str, state: str, max_files_per_trigger: int | None = None) -> str:
    """Run the scoring stream over the requests table; returns the inference-log path."""
    freeze_serving_config(spark, root, state)
    folder, glob = source_of(spark, root, "requests")
    stream = file_stream(spark, folder, REQUESTS, glob, max_files_per_trigger)
    log = f"{state}/inference_log"
    run_available(start_scoring(stream, state, log))
    return log


def stream_score_requests(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the requests table as a stream and return the inference log once all rows are in."""
    state = out or fresh_dir(spark, "stream-score")
    return read_log(spark, score_stream_to_log(spark, root, state, max_files_per_trigger))


def traffic_by_version(log: DataFrame) -> DataFrame:
    """Requests, errors, first and last time and mean latency per model and version that answered."""
    return log.groupBy("model_name", "version").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("status") == "error").cast("bigint").alias("errors"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.avg("latency_ms").alias("mean_latency_ms"))


def start_endpoint(spark: SparkSession, root: str, state: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Serve the requests that land in ``root`` into ``<state>/inference_log`` until the query is stopped."""
    folder, glob = source_of(spark, root, "requests")
    stream = file_stream(spark, folder, REQUESTS, glob, max_files_per_trigger)
    return start_scoring(stream, state, f"{state}/inference_log", CONTINUOUS)


def stream_live_endpoint(spark: SparkSession, root: str, out: str | None = None, change: datetime = ROUTE_CHANGE,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Traffic per model and version while every routed model moves to its latest version at ``change``.

    The request's own time decides which routes it gets, however late it was captured.
    """
    state = out or fresh_dir(spark, "live-endpoint")
    t = Tables(spark, root)
    freeze_serving_config(spark, root, state)
    latest = t.routes.select("model_name").distinct().select(
        "model_name", F.lit("latest").alias("target"), F.lit(100).alias("traffic_percentage"))
    set_routes(spark, state, latest, t.versions, change)
    query = start_endpoint(spark, root, state, max_files_per_trigger)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return traffic_by_version(read_log(spark, f"{state}/inference_log"))
