"""Serving queries over the captured request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelherd.operators import registry, serving
from modelherd.session import fresh_dir
from modelherd.sources.registry_store import registry_tables
from modelherd.sources.sinks import append_new
from modelherd.sources.tables import Tables


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for every record of every distinct request, or the reason it failed."""
    t = Tables(spark, root)
    coefs = registry.production_coefficients(t.versions, t.coefficients)
    return serving.score_requests(t.requests, coefs)


def route_requests(spark: SparkSession, root: str) -> DataFrame:
    """Route and version of every distinct request by its model's traffic split."""
    t = Tables(spark, root)
    return serving.route_requests(t.requests, t.routes, t.versions).select(
        "request_id", "model_name", "target", "version")


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request log without captured copies and client retries."""
    return serving.dedupe_requests(Tables(spark, root).requests)


def traffic_share_report(spark: SparkSession, root: str) -> DataFrame:
    """Configured against received share of every route."""
    t = Tables(spark, root)
    routed = serving.route_requests(t.requests, t.routes, t.versions)
    return serving.traffic_share_report(t.routes, routed)


def route_validation(spark: SparkSession, root: str) -> DataFrame:
    """Problems in each model's routes that would block a deployment."""
    t = Tables(spark, root)
    return serving.route_validation(t.routes, t.versions)


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per model and hour."""
    return serving.approx_latency_percentiles(Tables(spark, root).requests)


def served(spark: SparkSession, root: str, registry_path: str | None = None) -> DataFrame:
    t = registry_tables(spark, root, registry_path)
    return serving.serve(t.requests, t.routes, t.versions, t.coefficients)


def serve_requests(spark: SparkSession, root: str, log: str | None = None, registry_path: str | None = None) -> DataFrame:
    """Route and score the captured requests and append them to an inference log partitioned by
    date; requests already in the log are not appended again. Returns the log."""
    path = log or f"{fresh_dir(spark, 'serving')}/inference_log"
    append_new(spark, served(spark, root, registry_path), path, key=["request_id"], partition_by=["date"])
    return spark.read.parquet(path).select(
        "request_id", "model_name", "ts", "date", "target", "version", "status", "error", "predictions", "latency_ms")


def serving_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Volume, error rate and latency per model per minute of the served log."""
    return serving.serving_metrics(served(spark, root))


def request_error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per model and day: served requests, successes, and bad_json, bad_record and no_model errors,
    to tell client bugs from missing models."""
    return serving.request_error_breakdown(served(spark, root))


def unmatched_model_names(spark: SparkSession, root: str) -> DataFrame:
    """Requested model names unknown to the registry and run history, with the known name they
    match when case and surrounding white space are ignored."""
    t = Tables(spark, root)
    known = t.runs.select("model_name").unionByName(t.versions.select("model_name"))
    return serving.unmatched_model_names(t.requests, known)
