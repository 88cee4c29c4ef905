"""Hand-computed cases and properties of the operators, on small rows built here."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from modelherd.operators import drift, monitoring, profiles, quality, registry, serving, splits
from modelherd.operators.splits import UnassemblableRowsError

UTC = timezone.utc
T0 = datetime(2025, 6, 1, tzinfo=UTC)


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_new_records_keeps_only_rows_after_the_cutoff(spark):
    inc = rows(spark, [(1, "m", T0 - timedelta(hours=1)), (2, "m", T0), (3, "m", T0 + timedelta(hours=1)),
                       (4, "m", None)], "obs_id long, model_name string, event_ts timestamp")
    cut = rows(spark, [("m", T0)], "model_name string, cutoff timestamp")
    assert [r.obs_id for r in monitoring.new_records(inc, cut).collect()] == [3]
    none = rows(spark, [], "model_name string, cutoff timestamp")
    assert sorted(r.obs_id for r in monitoring.new_records(inc, none).collect()) == [1, 2, 3, 4]


def test_assemble_fails_with_count_unless_skipping(spark):
    df = rows(spark, [(1, "m", 1.0, 2.0, 3.0), (2, "m", None, 2.0, 3.0), (3, "m", float("nan"), 1.0, 1.0),
                      (4, "m", float("inf"), 1.0, 1.0)],
              "obs_id long, model_name string, feature1 double, feature2 double, feature3 double")
    with pytest.raises(UnassemblableRowsError, match="2 rows"):
        splits.assemble_features(df)
    kept = splits.assemble_features(df, skip_invalid=True).collect()
    assert sorted(r.obs_id for r in kept) == [1, 4]
    with pytest.raises(ValueError, match="not in the table"):
        splits.assemble_features(df, ["feature1", "nope"])


def _profile(spark, values, by="model_name"):
    df = rows(spark, [("m", v, v, v) for v in values], "model_name string, feature1 double, feature2 double, feature3 double")
    return profiles.feature_profile(df, ["feature1"])


@pytest.mark.parametrize("current,expected", [([2.0, 3.0, 4.0], (1.0, 0.0, 0.5)), ([0.0, 2.0, 4.0], (0.0, 1.0, 0.5))])
def test_feature_drift_hand_cases(spark, current, expected):
    base = _profile(spark, [1.0, 2.0, 3.0])
    cur = rows(spark, [("m", v) for v in current], "model_name string, feature1 double")
    r = drift.feature_drift(base, cur, ["feature1"]).collect()[0]
    assert (r.mean_shift, r.spread_shift, r.drift) == pytest.approx(expected)


def test_drift_score_skips_unusable_features_and_is_strict(spark):
    d = rows(spark, [("m", "feature1", 0.5), ("m", "feature2", None), ("n", "feature1", None)],
             "model_name string, feature string, drift double")
    got = {r.model_name: r for r in drift.drift_score(d).collect()}
    assert (got["m"].drift_score, got["m"].features_used, got["m"].drift) == (0.5, 1, True)
    assert (got["n"].drift_score, got["n"].features_used, got["n"].drift) == (0.0, 0, False)
    at = drift.drift_score(d.where("model_name = 'm'"), default_threshold=0.5).collect()[0]
    assert at.drift is False


def test_table_has_zero_drift_from_itself(spark):
    values = [1.0, 4.0, 2.0, 8.0, 5.0]
    base = _profile(spark, values)
    cur = rows(spark, [("m", v) for v in values], "model_name string, feature1 double")
    assert drift.feature_drift(base, cur, ["feature1"]).collect()[0].drift == 0.0


def test_profile_merge_equals_profile_of_union(spark):
    a = [("m", float(i) * 1.5) for i in range(7)] + [("n", 3.0)] + [("m", float("nan"))]
    b = [("m", float(i) ** 2) for i in range(5)] + [("n", 4.0), ("o", 1.0), ("o", float("inf"))]
    schema = "model_name string, feature1 double"
    merged = profiles.merge_profiles(profiles.feature_profile(rows(spark, a, schema), ["feature1"]),
                                     profiles.feature_profile(rows(spark, b, schema), ["feature1"]))
    direct = profiles.feature_profile(rows(spark, a + b, schema), ["feature1"])
    got = {r.model_name: r for r in merged.collect()}
    for r in direct.collect():
        g = got[r.model_name]
        assert g.n == r.n
        assert (g.mean is None and r.mean is None) or math.isclose(g.mean, r.mean, rel_tol=1e-12)
        assert (g.stddev is None and r.stddev is None) or math.isclose(g.stddev, r.stddev, rel_tol=1e-9)


def test_degradation_cases(spark):
    models = rows(spark, [(m,) for m in "abcdefg"], "model_name string")
    prod = rows(spark, [("a", 1, 20.0), ("b", 1, 20.0), ("c", 1, 20.0), ("d", 1, 20.0), ("f", 1, 0.0), ("g", 1, None)],
                "model_name string, version long, rmse double")
    recent = rows(spark, [("a", 21.0), ("b", 22.0), ("c", 10.0), ("d", None), ("f", 5.0), ("g", 5.0)],
                  "model_name string, recent_rmse double")
    got = {r.model_name: r.degraded for r in monitoring.performance_degradation(models, prod, recent).collect()}
    assert got == {"a": False, "b": True, "c": False, "d": False, "e": True, "f": False, "g": False}


def test_retrain_due_cases(spark):
    as_of = datetime(2026, 2, 1, tzinfo=UTC)
    models = rows(spark, [("a",), ("b",), ("c",)], "model_name string")
    prod = rows(spark, [("a", as_of - timedelta(days=6, hours=2)), ("b", as_of - timedelta(days=7))],
                "model_name string, trained_at timestamp")
    got = {r.model_name: (r.age_days, r.due) for r in monitoring.retrain_due(models, prod, as_of=as_of).collect()}
    assert got == {"a": (6, False), "b": (7, True), "c": (None, True)}


def test_retrain_decision_truth_table(spark):
    import itertools
    combos = list(itertools.product([False, True], repeat=4))
    names = [f"m{i}" for i in range(16)]
    models = rows(spark, [(n,) for n in names], "model_name string")

    def sig(col, k):
        return rows(spark, [(n, c[k]) for n, c in zip(names, combos)], f"model_name string, {col} boolean")

    out = monitoring.retrain_decision(models, sig("has_new_data", 0), sig("drift", 1), sig("degraded", 2),
                                      sig("due", 3)).collect()
    assert sum(r.retrain for r in out) == 7
    for r in out:
        assert r.retrain == (r.has_new_data and (r.drift or r.degraded or r.due))
        assert r.reasons == [n for n, f in (("drift", r.drift), ("degradation", r.degraded), ("schedule", r.due)) if f]


def test_promotion_cases(spark):
    versions = rows(spark, [("a", 2, "ca", "None"),
                            ("b", 1, "ib", "Production"), ("b", 2, "cb", "None"),
                            ("c", 1, "ic", "Production"), ("c", 2, "cc", "None"),
                            ("d", 1, "id", "Production"), ("d", 2, "cd", "None"),
                            ("e", 1, "ie", "Production"), ("e", 2, "ce", "None")],
                    "model_name string, version long, run_id string, stage string")
    rmse = {"ca": 2.0, "cb": 2.0, "cc": 2.0, "cd": 2.0, "ce": 2.0, "ib": 3.0, "ic": 2.0, "id": 1.0}
    runs = rows(spark, [(k, {"rmse": v}) for k, v in rmse.items()] + [("ie", {})],
                "run_id string, metrics map<string,double>")
    got = {r.model_name: r.promote for r in registry.promotion_decision(runs, versions).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": False, "e": True}


def test_stage_transition_archives_replaced_version(spark):
    versions = rows(spark, [("m", 1, "r1", "Production"), ("m", 2, "r2", "None")],
                    "model_name string, version long, run_id string, stage string")
    runs = rows(spark, [("r1", {"rmse": 3.0}), ("r2", {"rmse": 2.0})], "run_id string, metrics map<string,double>")
    got = {r.version: r.stage for r in registry.stage_transition(runs, versions).collect()}
    assert got == {1: "Archived", 2: "Production"}
    dated = versions.unionByName(rows(spark, [("n", 1, "r3", "Production")], versions.schema)).withColumn("stage_ts", F.lit(T0))
    times = {(r.model_name, r.version): r.stage_ts for r in registry.stage_transition(runs, dated).collect()}
    assert times["n", 1] < min(times["m", 1], times["m", 2])


def _req(spark, payloads):
    # Payloads below are made up for the test, including the deliberately broken ones.
    return rows(spark, [(i, None, "m", T0, 1.0, p) for i, p in enumerate(payloads)],
                "request_id long, client_request_id string, model_name string, ts timestamp, latency_ms double, "
                "payload string")


def test_score_requests_cases(spark):
    coefs = rows(spark, [("m", 1, ["feature1", "feature2", "feature3"], [0.5, 0.3, 0.2], 5.0)],
                 "model_name string, version long, features array<string>, weights array<double>, intercept double")
    payloads = ['{"dataframe_records": [{"feature1": 50.0, "feature2": 25.0, "feature3": 12.5}]}',
                '{"dataframe_records": [{"feature1": 50, "feature2": 25, "feature3": 12.5}, {"feature3": 12.5, "feature2": 25, "feature1": 50, "x": "ü"}]}',
                '{"dataframe_records": [{"feature1": 50.0, "feature2": 25.0',
                '{"dataframe_records": [{"feature1": 50.0, "feature2": 25.0}]}',
                '{"dataframe_records": [{"feature1": "50.0", "feature2": 25.0, "feature3": 1}]}',
                '{"dataframe_records": [{"feature1": null, "feature2": 25.0, "feature3": 1}]}',
                '{"dataframe_records": []}',
                '{"dataframe_records": [1, 2]}',
                '[{"feature1": 1}]']
    got = {r.request_id: r for r in serving.score_requests(_req(spark, payloads), coefs).collect()}
    assert got[0].predictions == [pytest.approx(40.0)]
    assert got[1].predictions == [pytest.approx(40.0), pytest.approx(40.0)]
    assert [got[i].error for i in range(2, 9)] == ["bad_json", "bad_record", "bad_record", "bad_record", None,
                                                   "bad_json", "bad_json"]
    assert got[6].status == "ok" and got[6].predictions == []
    unknown = serving.score_requests(_req(spark, payloads[:1]).withColumn("model_name", F.lit("M")), coefs).collect()[0]
    assert (unknown.status, unknown.error, unknown.predictions) == ("error", "no_model", None)


def test_routing_follows_shares_and_resolves_versions(spark):
    reqs = rows(spark, [(i, None, "m", T0, 1.0, "{}") for i in range(4000)],
                "request_id long, client_request_id string, model_name string, ts timestamp, latency_ms double, "
                "payload string")
    routes = rows(spark, [("m", "production", 70), ("m", "latest", 20), ("m", "7", 10)],
                  "model_name string, target string, traffic_percentage int")
    versions = rows(spark, [("m", 1, "a", "Production"), ("m", 3, "b", "None")],
                    "model_name string, version long, run_id string, stage string")
    routed = serving.route_requests(reqs, routes, versions)
    counts = {r.target: (r.n, r.version) for r in routed.groupBy("target", "version").agg(F.count("*").alias("n")).collect()}
    assert counts["production"][1] == 1 and counts["latest"][1] == 3 and counts["7"][1] is None
    assert abs(counts["production"][0] / 4000 - 0.7) < 0.03
    assert abs(counts["latest"][0] / 4000 - 0.2) < 0.03


def test_dedupe_keeps_first_attempt(spark):
    reqs = rows(spark, [(1, "c", "m", T0 + timedelta(seconds=5), 1.0, "{}"), (2, "c", "m", T0, 1.0, "{}"),
                        (2, "c", "m", T0, 1.0, "{}"), (3, None, "m", T0, 1.0, "{}"), (4, None, "m", T0, 1.0, "{}"),
                        (5, "d", "m", T0, 1.0, "{}"), (6, "d", "m", T0, 1.0, "{}")],
                "request_id long, client_request_id string, model_name string, ts timestamp, latency_ms double, "
                "payload string")
    assert sorted(r.request_id for r in serving.dedupe_requests(reqs).collect()) == [2, 3, 4, 5]


def test_keyed_split_is_stable_and_partition_independent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "obs_id")
    a = {r.obs_id: r.split for r in splits.keyed_train_test_split(df).collect()}
    b = {r.obs_id: r.split for r in splits.keyed_train_test_split(df.repartition(13).union(spark.range(5000, 6000)
                                                                                              .withColumnRenamed("id", "obs_id"))).collect()}
    assert all(b[k] == v for k, v in a.items())
    assert set(a.values()) == {"train", "test"}
    assert 0.77 < sum(v == "train" for v in a.values()) / len(a) < 0.83


def test_clean_observations_drops_conflicts_and_normalises(spark):
    schema = ("obs_id long, model_name string, segment string, feature1 double, feature2 double, feature3 double, "
              "target double, event_ts timestamp")
    data = [(1, "m", " North\t", 1.0, 1.0, 1.0, 1.0, T0), (1, "m", " North\t", 1.0, 1.0, 1.0, 1.0, T0),
            (2, "m", "x", 1.0, 1.0, 1.0, 1.0, T0), (2, "m", "x", 1.0, 1.0, 1.0, 2.0, T0),
            (3, "m", "  ", 1.0, 1.0, 1.0, 1.0, T0), (4, "m", None, float("nan"), 1.0, 1.0, 1.0, T0),
            (5, "m", None, 1.0, 1.0, 1.0, 1.0, T0)]
    got = {r.obs_id: r.segment for r in quality.clean_observations(rows(spark, data, schema)).collect()}
    assert got == {1: "north", 3: None, 5: None}


def test_merge_upserts_rerun_changes_nothing(spark):
    obs_schema = ("obs_id long, model_name string, segment string, feature1 double, feature2 double, "
                  "feature3 double, target double, event_ts timestamp")
    inc_schema = ("obs_id long, model_name string, feature1 double, feature2 double, feature3 double, target double, "
                  "event_ts timestamp, arrived_ts timestamp, source_file string")
    obs = rows(spark, [(1, "m", "b", 1.0, 1.0, 1.0, 1.0, T0), (1, "m", "a", 1.0, 1.0, 1.0, 1.0, T0),
                       (2, "m", "c", 2.0, 2.0, 2.0, 2.0, T0)], obs_schema)
    inc = rows(spark, [(1, "m", 9.0, 9.0, 9.0, None, T0, T0 + timedelta(days=2), "f"),
                       (1, "m", 8.0, 8.0, 8.0, 5.0, T0, T0 + timedelta(days=1), "f"),
                       (3, "m", 1.0, None, 1.0, 1.0, T0, T0, "f")], inc_schema)
    once = quality.merge_upserts(obs, inc)
    twice = quality.merge_upserts(once, inc)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    got = {r.obs_id: r for r in once.collect()}
    assert got[1].feature1 == 9.0 and got[1].target is None and got[1].segment == "a"
    assert got[2].arrived_ts is None and 3 not in got


def test_regression_metrics_match_mllib_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    from modelherd.operators.scoring import regression_metrics

    df = spark.createDataFrame([(float(i), float(i) + ((i * 7) % 5) - 2.0) for i in range(50)],
                               "target double, prediction double")
    got = regression_metrics(df).collect()[0]
    for metric in ("rmse", "mae", "r2"):
        want = RegressionEvaluator(labelCol="target", predictionCol="prediction", metricName=metric).evaluate(df)
        assert math.isclose(got[metric], want, rel_tol=1e-9)


def test_written_ids_round_trip(spark, tmp_path):
    from modelherd.sources.synthetic import write_ids

    back = write_ids(spark, str(tmp_path / "ids"), 1000)
    assert sorted(r.id for r in back.collect()) == list(range(1000))


def test_recommended_settings_scale_with_input():
    from modelherd.session import recommended_settings

    small = recommended_settings(10 * 1024**3)
    big = recommended_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_drift_over_all_incoming_rows_differs_from_new_rows_only(spark, sf001):
    from modelherd.plans import monitor

    new_only = {r.model_name: r.drift_score for r in monitor.drift_score(spark, sf001).collect()}
    everything = {r.model_name: r.drift_score for r in monitor.drift_score(spark, sf001, only_new=False).collect()}
    assert set(new_only) == set(everything)
    assert any(abs(new_only[m] - everything[m]) > 1e-12 for m in new_only)
