"""Streams give their batch results whatever the micro-batching, and resume after a stop."""

import pytest
from pyspark.sql import functions as F

from modelherd.operators.serving import serve
from modelherd.plans import data, monitor, serving
from modelherd.sources.tables import Tables
from modelherd.streaming import counts, ingest, scoring, windows
from modelherd.streaming.common import state_for
from tests.compare import assert_same_rows, rows_of_spark
from tests.landing import land_rest, landing_folder


@pytest.fixture(scope="module")
def landed(sf001, tmp_path_factory):
    return landing_folder(sf001, str(tmp_path_factory.mktemp("landed")), {"incoming": 6, "requests": 5})


def same(a, b):
    assert_same_rows(rows_of_spark(a), rows_of_spark(b.select(*a.columns)), a.columns)


def test_ingest_stream_equals_batch_merge_across_batches(spark, landed, scratch):
    streamed = ingest.stream_ingest_incoming(spark, landed, f"{scratch}/s", max_files_per_trigger=1)
    same(streamed, data.merge_incoming_upsert(spark, landed, f"{scratch}/b"))
    quarantined = ingest.quarantine_view(spark, f"{scratch}/s").drop("batch_id")
    same(quarantined, data.quarantine_incoming(spark, landed))


def test_ingest_stream_resumes_after_stop(spark, sf001, tmp_path):
    root = landing_folder(sf001, str(tmp_path / "t"), {"incoming": 6}, keep={"incoming": 2})
    state = str(tmp_path / "state")
    first = ingest.stream_ingest_incoming(spark, root, state, max_files_per_trigger=1).count()
    assert first > 0
    land_rest(sf001, root, "incoming", 6)
    resumed = ingest.stream_ingest_incoming(spark, root, state, max_files_per_trigger=2)
    same(resumed, data.merge_incoming_upsert(spark, root, str(tmp_path / "b")))
    quarantined = ingest.quarantine_view(spark, state).drop("batch_id")
    same(quarantined, data.quarantine_incoming(spark, root))


def test_score_stream_writes_each_request_once(spark, landed, scratch):
    log = scoring.stream_score_requests(spark, landed, f"{scratch}/s", max_files_per_trigger=1)
    assert log.count() == log.select("request_id").distinct().count()
    same(log, serving.serve_requests(spark, landed, f"{scratch}/b/log"))


def test_score_stream_resumes_after_stop(spark, sf001, tmp_path):
    root = landing_folder(sf001, str(tmp_path / "t"), {"requests": 5}, keep={"requests": 3})
    state = str(tmp_path / "state")
    scoring.stream_score_requests(spark, root, state, max_files_per_trigger=1).count()
    land_rest(sf001, root, "requests", 5)
    log = scoring.stream_score_requests(spark, root, state, max_files_per_trigger=1)
    same(log, serving.serve_requests(spark, root, str(tmp_path / "b")))


def test_copy_of_a_request_is_written_once_after_any_pause(spark, sf001, tmp_path):
    root = landing_folder(sf001, str(tmp_path / "t"), {"requests": 2})
    state = str(tmp_path / "state")
    before = scoring.stream_score_requests(spark, root, state).count()
    for day in (1, 2):  # restarts after which only copies land; nothing about them depends on the clock
        spark.read.parquet(f"{root}/requests.parquet").limit(500).coalesce(1).write.parquet(str(tmp_path / f"copy{day}"))
        copy = next((tmp_path / f"copy{day}").glob("*.parquet"))
        copy.rename(f"{root}/requests.parquet/late-{day}.parquet")
        assert scoring.stream_score_requests(spark, root, state).count() == before


def test_live_endpoint_serves_each_request_by_the_routes_of_its_time(spark, sf001, landed, scratch):
    got = scoring.stream_live_endpoint(spark, landed, f"{scratch}/s", max_files_per_trigger=2)
    t = Tables(spark, sf001)
    latest = t.routes.select("model_name").distinct().withColumn("target", F.lit("latest")).withColumn("traffic_percentage", F.lit(100))
    early = F.col("ts") < F.lit(scoring.ROUTE_CHANGE)
    served = serve(t.requests.where(early), t.routes, t.versions, t.coefficients).unionByName(
        serve(t.requests.where(~early), latest, t.versions, t.coefficients))
    same(got, scoring.traffic_by_version(served))


def test_endpoint_serves_requests_that_land_while_it_runs(spark, sf001, tmp_path):
    root = landing_folder(sf001, str(tmp_path / "t"), {"requests": 3}, keep={"requests": 1})
    state = str(tmp_path / "state")
    scoring.freeze_serving_config(spark, root, state)
    query = scoring.start_endpoint(spark, root, state)
    try:
        query.processAllAvailable()
        first = scoring.read_log(spark, f"{state}/inference_log").count()
        land_rest(sf001, root, "requests", 3)
        query.processAllAvailable()
        log = scoring.read_log(spark, f"{state}/inference_log")
        assert 0 < first < log.count() and query.isActive
    finally:
        query.stop()
    same(log, serving.serve_requests(spark, root, str(tmp_path / "b")))


def test_new_data_counts_stream_equals_batch_and_never_decreases(spark, landed, scratch):
    got = counts.stream_new_data_counts(spark, landed, f"{scratch}/s", max_files_per_trigger=1)
    same(got, monitor.new_data_check(spark, landed))
    state, _ = state_for(f"{scratch}/s", monitor.Signals(spark, landed).cutoffs.select("model_name", "cutoff"))
    snaps = spark.read.parquet(f"{state}/counts").groupBy("model_name").agg(
        F.sort_array(F.collect_list(F.struct("batch_id", "new_rows"))).alias("h")).collect()
    for row in snaps:
        values = [x["new_rows"] for x in row["h"]]
        assert values == sorted(values)


@pytest.mark.parametrize("fn", [windows.stream_drift_windows, windows.stream_accuracy_windows])
def test_day_windows_do_not_depend_on_batching(spark, sf001, landed, scratch, fn):
    one = fn(spark, sf001, f"{scratch}/one")
    many = fn(spark, landed, f"{scratch}/many", max_files_per_trigger=1)
    assert one.count() > 0
    same(one, many)


def _exact_rank_bounds(values, q, eps=0.01):
    s = sorted(values)
    n = len(s)
    lo = s[max(0, min(n - 1, int((q - eps) * (n - 1))))]
    hi = s[max(0, min(n - 1, -(-int((q + eps) * (n - 1) * 1e9) // int(1e9))))]
    return lo, hi


def test_serving_metrics_stream_matches_batch(spark, landed, scratch):
    live = windows.stream_serving_metrics(spark, landed, f"{scratch}/s", max_files_per_trigger=1)
    exact = serving.serving_metrics(spark, landed)
    same(live, exact)
    served = serving.served(spark, landed).where(F.col("latency_ms").isNotNull())
    lat = {}
    for r in served.select("model_name", F.window("ts", "1 minute").start.alias("ws"), "latency_ms").collect():
        lat.setdefault((r[0], r[1]), []).append(r[2])
    for r in live.collect():
        values = lat.get((r["model_name"], r["window_start"]))
        if not values:
            assert r["p50_latency_ms"] is None
            continue
        for q, got in ((0.5, r["p50_latency_ms"]), (0.95, r["p95_latency_ms"])):
            lo, hi = _exact_rank_bounds(values, q)
            assert lo - 1e-9 <= got <= hi + 1e-9


def test_new_data_counts_resume_after_stop(spark, sf001, tmp_path):
    root = landing_folder(sf001, str(tmp_path / "t"), {"incoming": 6}, keep={"incoming": 2})
    state = str(tmp_path / "state")
    partial = {r.model_name: r.new_rows for r in counts.stream_new_data_counts(spark, root, state).collect()}
    land_rest(sf001, root, "incoming", 6)
    final = counts.stream_new_data_counts(spark, root, state, max_files_per_trigger=2)
    same(final, monitor.new_data_check(spark, root))
    for r in final.collect():
        assert r.new_rows >= partial.get(r.model_name, 0)


@pytest.mark.parametrize("fn", [windows.stream_drift_windows, windows.stream_accuracy_windows])
def test_day_windows_resume_after_stop(spark, sf001, tmp_path, fn):
    root = landing_folder(sf001, str(tmp_path / "t"), {"incoming": 6}, keep={"incoming": 3})
    state = str(tmp_path / "state")
    fn(spark, root, state, max_files_per_trigger=1).count()
    land_rest(sf001, root, "incoming", 6)
    resumed = fn(spark, root, state, max_files_per_trigger=2)
    same(resumed, fn(spark, sf001, str(tmp_path / "once")))


def test_serving_metrics_stream_resumes_after_stop(spark, sf001, tmp_path):
    root = landing_folder(sf001, str(tmp_path / "t"), {"requests": 5}, keep={"requests": 3}, order_by="ts")
    state = str(tmp_path / "state")
    windows.stream_serving_metrics(spark, root, state).count()
    land_rest(sf001, root, "requests", 5, order_by="ts")
    live = windows.stream_serving_metrics(spark, root, state)
    cols = ["model_name", "window_start", "window_end", "requests", "errors", "error_rate", "mean_latency_ms"]
    same(live.select(*cols), serving.serving_metrics(spark, root).select(*cols))


def test_new_cutoffs_start_counting_anew(spark, sf001, landed, tmp_path):
    state = str(tmp_path / "state")
    counts.stream_new_data_counts(spark, landed, state).count()
    versions = Tables(spark, landed).versions
    demoted = landing_folder(sf001, str(tmp_path / "later"), {"incoming": 3})
    (tmp_path / "later" / "versions.parquet").unlink()
    versions.withColumn("stage", F.lit("None")).write.parquet(f"{demoted}/versions.parquet")
    same(counts.stream_new_data_counts(spark, demoted, state), monitor.new_data_check(spark, demoted))


def _latest_by_hand(t):
    """Each request's version, from plain loops over the registry."""
    since = {r.run_id: r.training_ts for r in t.runs.collect() if r.training_ts}
    versions = {}
    for v in t.versions.collect():
        if v.run_id in since:
            versions.setdefault(v.model_name, []).append((v.version, since[v.run_id]))
    return {r.request_id: max((v for v, start in versions.get(r.model_name, []) if start <= r.ts), default=None)
            for r in t.requests.select("request_id", "model_name", "ts").distinct().collect()}


def test_latest_endpoint_answers_by_the_versions_of_each_time(spark, sf001, landed, scratch):
    found = scoring.stream_latest_endpoint(spark, landed, f"{scratch}/s", max_files_per_trigger=2).collect()
    expected = _latest_by_hand(Tables(spark, sf001))
    assert {r.request_id: r.version for r in found} == expected and len(found) == len(expected)
    assert {r.error for r in found if r.version is None} <= {"no_model", "bad_json", "bad_record"}
    assert all((r.predictions is None) == (r.status == "error") == (r.error is not None) for r in found)
