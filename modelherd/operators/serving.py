"""Serving over tables of captured requests: routing by traffic split, scoring JSON payloads,
de-duplication, the inference log and its metrics.

Requests meet per-model tables (routes, coefficients) only through joins on the
model; those sides are small and Spark broadcasts them when their measured size
allows. Payload parsing and scoring are column expressions with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelherd.functions.columns import keyed_uniform, linear_prediction, utc_day, utc_floor, weight_of, MICROS_PER_HOUR
from modelherd.functions.joins import broadcast_if_small
from modelherd.functions.payloads import NO_MODEL, payload_error, record_values, request_records
from modelherd.operators.registry import PRODUCTION, highest_in_stage
from modelherd.sources.tables import FEATURES


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: rows with the same id are copies captured twice."""
    return requests.dropDuplicates(["request_id"])


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """Drop captured copies, then keep only the first attempt (earliest ts, then smallest id)
    of each client request id; rows without a client id are all kept.

    One aggregation does both: rows are grouped by client id, or by request id where the
    client id is null, and each group keeps its smallest (ts, request_id) row. Copies of
    a request and retries of a client request are combined map-side, so many of them
    never meet in one task, and the log is read once.
    """
    rest = [c for c in requests.columns if c not in ("ts", "request_id")]
    solo = F.when(F.col("client_request_id").isNull(), F.col("request_id"))
    first = requests.groupBy(F.col("client_request_id").alias("__cid"), solo.alias("__solo")).agg(
        F.min(F.struct("ts", "request_id", *rest)).alias("r"))
    return first.select("r.*").select(*requests.columns)


def resolved_routes(routes: DataFrame, versions: DataFrame) -> DataFrame:
    """Routes with their share interval [lo, hi) of the unit range and the version each resolves to.

    Routes of a model are ordered by target text; ``hi`` is the running total of
    traffic_percentage / 100. 'production' resolves to the highest Production version,
    'latest' to the highest version, a number to that version if it exists.
    """
    r = routes.dropDuplicates(["model_name", "target"])
    order = Window.partitionBy("model_name").orderBy("target").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("cum", F.sum("traffic_percentage").over(order))
    r = r.withColumn("lo", (F.col("cum") - F.col("traffic_percentage")) / F.lit(100.0)).withColumn(
        "hi", F.col("cum") / F.lit(100.0))
    prod = highest_in_stage(versions, PRODUCTION, "prod_version", "prod_run").select("model_name", "prod_version")
    latest = versions.groupBy("model_name").agg(F.max("version").alias("latest_version"))
    known = versions.select("model_name", F.col("version").alias("pinned"),
                            F.col("version").alias("pinned_version")).distinct()
    pinned = F.when(F.col("target").rlike("^[0-9]+$"), F.col("target").try_cast("bigint"))
    r = (r.withColumn("pinned", pinned)
         .join(prod, "model_name", "left").join(latest, "model_name", "left")
         .join(known, ["model_name", "pinned"], "left"))
    version = (F.when(F.col("target") == "production", F.col("prod_version"))
               .when(F.col("target") == "latest", F.col("latest_version"))
               .otherwise(F.col("pinned_version")))
    return r.select("model_name", "target", "traffic_percentage", "lo", "hi", version.alias("version"))


def route_requests(requests: DataFrame, routes: DataFrame, versions: DataFrame, seed: int = 42) -> DataFrame:
    """Assign each distinct request a route and version by its keyed uniform number.

    A request takes the first route (by target text) whose running share exceeds u;
    target and version are null when the model has no routes or u is not covered.
    """
    return route_with(requests, resolved_routes(routes, versions), seed)


def route_with(requests: DataFrame, resolved: DataFrame, seed: int = 42) -> DataFrame:
    """:func:`route_requests` with routes already resolved by :func:`resolved_routes`."""
    reqs = distinct_requests(requests).withColumn("u", keyed_uniform("request_id", seed))
    rr = broadcast_if_small(resolved.withColumnRenamed("model_name", "route_model"))
    cond = ((reqs.model_name == rr.route_model) & (reqs.u >= rr.lo) & (reqs.u < rr.hi))
    joined = reqs.join(rr, cond, "left")
    return joined.select(*requests.columns, "target", "version")


def traffic_share_report(routes: DataFrame, routed: DataFrame) -> DataFrame:
    """Configured share of every route against the share of requests it received."""
    per_route = routed.where(F.col("target").isNotNull()).groupBy("model_name", "target").agg(
        F.count(F.lit(1)).alias("requests"))
    r = routes.dropDuplicates(["model_name", "target"]).select("model_name", "target", "traffic_percentage")
    # The model total is a window over the small per-route counts, so the log is read once.
    out = r.join(per_route, ["model_name", "target"], "left").withColumn(
        "model_requests", F.sum("requests").over(Window.partitionBy("model_name")))
    requests = F.coalesce(F.col("requests"), F.lit(0)).cast("bigint")
    share = F.when(F.coalesce(F.col("model_requests"), F.lit(0)) > 0, requests / F.col("model_requests"))
    return out.select("model_name", "target", "traffic_percentage", requests.alias("requests"), share.alias("share"))


def route_validation(routes: DataFrame, versions: DataFrame) -> DataFrame:
    """Per model with routes: total share and the problems that block deployment."""
    r = routes.dropDuplicates(["model_name", "target"])
    numeric = F.col("target").rlike("^[0-9]+$")
    known = versions.select("model_name", F.col("version").alias("pinned"),
                            F.col("version").alias("known_version")).distinct()
    has_prod = versions.where(F.col("stage") == PRODUCTION).select("model_name").distinct() \
        .withColumn("has_production", F.lit(True))
    has_any = versions.select("model_name").distinct().withColumn("has_versions", F.lit(True))
    r = r.withColumn("pinned", F.when(numeric, F.col("target").try_cast("bigint")))
    r = r.join(known, ["model_name", "pinned"], "left")
    per_model = r.groupBy("model_name").agg(
        F.sum("traffic_percentage").cast("bigint").alias("total_percentage"),
        F.max(~F.col("target").isin("production", "latest") & ~numeric).alias("bad_target"),
        F.max(numeric & F.col("known_version").isNull()).alias("unknown_version"),
        F.max(F.col("target") == "production").alias("wants_production"),
        F.max(F.col("target") == "latest").alias("wants_latest"),
    ).join(has_prod, "model_name", "left").join(has_any, "model_name", "left")
    problems = F.array_compact(F.array(
        F.when(F.col("total_percentage") != 100, F.lit("sum_not_100")),
        F.when(F.col("bad_target"), F.lit("bad_target")),
        F.when(F.col("unknown_version"), F.lit("unknown_version")),
        F.when(F.col("wants_production") & F.col("has_production").isNull(), F.lit("no_production")),
        F.when(F.col("wants_latest") & F.col("has_versions").isNull(), F.lit("no_versions")),
    ))
    return per_model.select("model_name", "total_percentage", problems.alias("problems"),
                            (F.size(problems) == 0).alias("ok"))


def version_coefficients(versions: DataFrame, coefficients: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(model_name, version) with weights aligned by feature name and the intercept."""
    v = versions.select("model_name", "version", "run_id").dropDuplicates(["model_name", "version"])
    c = coefficients.select("run_id", *[weight_of("features", "weights", f).alias(f"w_{f}") for f in features],
                            "intercept")
    return v.join(c, "run_id", "inner").drop("run_id")


def send_all_traffic(routes: DataFrame, winners: DataFrame) -> DataFrame:
    """``routes`` where each model of ``winners`` (model_name, version) has one route, to that version; other models keep theirs."""
    moved = winners.select("model_name", F.col("version").cast("string").alias("target"), F.lit(100).alias("traffic_percentage"))
    return routes.join(winners.select("model_name"), "model_name", "left_anti").select(*routes.columns).unionByName(moved)


def answer_on_routes(routes: DataFrame, versions: DataFrame, coefficients: DataFrame, record: Mapping[str, float]) -> DataFrame:
    """Every route with the version it leads to and that version's prediction for ``record`` (null without version or coefficients)."""
    coefs = version_coefficients(versions, coefficients, list(record))
    answer = linear_prediction("intercept", {f: f"w_{f}" for f in record}, {f: F.lit(v) for f, v in record.items()})
    found = resolved_routes(routes, versions).select("model_name", "target", "traffic_percentage", "version")
    return found.join(coefs, ["model_name", "version"], "left").select(*found.columns, answer.alias("test_prediction"))


def _score(parsed: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add status, error and predictions to rows holding ``records`` and (possibly null) weights."""
    err = payload_error(F.col("records"), features)
    err = F.when(err.isNotNull(), err).when(F.col("intercept").isNull(), F.lit(NO_MODEL))

    def one(x):
        total = F.col("intercept")
        for f in features:
            w = F.col(f"w_{f}")
            total = total + F.when(w.isNull(), F.lit(0.0)).otherwise(w * x[f])
        return total

    preds = F.transform(record_values(F.col("records"), features), one)
    return (parsed.withColumn("error", err)
            .withColumn("status", F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("error")))
            .withColumn("predictions", F.when(F.col("error").isNull(), preds)))


def score_requests(requests: DataFrame, prod_coefs: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Score each record of each distinct request with its model's production coefficients.

    error is 'bad_json', 'bad_record' or 'no_model' (first that applies), else
    predictions are in record order; an empty record list gives [].
    """
    c = prod_coefs.select("model_name", "version",
                          *[weight_of("features", "weights", f).alias(f"w_{f}") for f in features], "intercept")
    rows = distinct_requests(requests).withColumn("records", request_records("payload"))
    scored = _score(rows.join(broadcast_if_small(c), "model_name", "left"), features)
    return scored.select("request_id", "model_name", "version", "status", "error", "predictions")


def serve(requests: DataFrame, routes: DataFrame, versions: DataFrame, coefficients: DataFrame,
          features: Sequence[str] = FEATURES, seed: int = 42) -> DataFrame:
    """Route each distinct request, score it with the routed version and shape the inference-log row."""
    return serve_with(requests, resolved_routes(routes, versions), version_coefficients(versions, coefficients, features),
                      features, seed)


def serve_with(requests: DataFrame, resolved: DataFrame, vc: DataFrame, features: Sequence[str] = FEATURES,
               seed: int = 42) -> DataFrame:
    """:func:`serve` with a fixed routing table and per-version coefficients, as a stream uses them."""
    routed = route_with(requests, resolved, seed)
    return answer(routed.join(broadcast_if_small(vc), ["model_name", "version"], "left"), features)


def answer(routed: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The inference-log row of each request that carries its target, version, weights and intercept (null: no model)."""
    scored = _score(routed.withColumn("records", request_records("payload")), features)
    return scored.select("request_id", "model_name", "ts", utc_day("ts").alias("date"), "target", "version",
                         "status", "error", "predictions", "latency_ms")


def serving_metrics(served: DataFrame, window: str = "1 minute") -> DataFrame:
    """Per model and tumbling window of ts: volume, errors, error rate, mean and exact p50/p95 latency."""
    g = served.groupBy("model_name", F.window("ts", window).alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("status") == "error").cast("bigint").alias("errors"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.percentile("latency_ms", F.array(F.lit(0.5), F.lit(0.95))).alias("p"),
    )
    return g.select("model_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_rate"),
                    "mean_latency_ms", F.col("p")[0].alias("p50_latency_ms"), F.col("p")[1].alias("p95_latency_ms"))


def approx_latency_percentiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per model and UTC hour over the distinct requests.

    ``percentile_approx`` keeps a bounded sketch per group, so a busy hour of a hot
    model costs bounded memory; its rank error is at most 1/accuracy.
    """
    rows = distinct_requests(requests).where(F.col("latency_ms").isNotNull())
    g = rows.groupBy("model_name", utc_floor("ts", MICROS_PER_HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return g.select("model_name", "hour_start", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"),
                    F.col("p")[2].alias("p99"))


def request_error_breakdown(served: DataFrame) -> DataFrame:
    """Per model and UTC day of the served log: requests, successes and each kind of error."""
    e = F.col("error")
    return served.groupBy("model_name", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("status") == "ok").cast("bigint").alias("ok"),
        F.count_if(e == "bad_json").cast("bigint").alias("bad_json"),
        F.count_if(e == "bad_record").cast("bigint").alias("bad_record"),
        F.count_if(e == NO_MODEL).cast("bigint").alias("no_model"),
    )


def unmatched_model_names(requests: DataFrame, known_models: DataFrame) -> DataFrame:
    """Requested model names that match no known model exactly, with how often they were asked
    for and the known model they match once case and surrounding white space are ignored."""
    def norm(c: str):
        return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))

    known = known_models.select("model_name").distinct()
    asked = (distinct_requests(requests).join(broadcast_if_small(known), "model_name", "left_anti")
             .groupBy("model_name").agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                                         F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    lookup = known.select(norm("model_name").alias("key"), F.col("model_name").alias("suggested_model")) \
        .groupBy("key").agg(F.min("suggested_model").alias("suggested_model"))
    return (asked.withColumn("key", norm("model_name"))
            .join(broadcast_if_small(lookup), "key", "left")
            .select("model_name", "requests", "first_ts", "last_ts", "suggested_model"))
