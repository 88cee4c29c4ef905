"""Release checks against plain computations over the same tables, outside Spark."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelherd.operators import distributions, registry, serving
from modelherd.plans import releases
from modelherd.plans.models import champion_challenger_eval
from modelherd.sources.tables import FEATURES, Tables


def _close(a, b):
    return a is None and (b is None or np.isnan(b)) or a == pytest.approx(b, rel=1e-9, abs=1e-9)


def _profile(values):
    values = values[np.isfinite(values)]
    return len(values), (values.mean() if len(values) else np.nan), (values.std(ddof=1) if len(values) > 1 else np.nan)


@pytest.fixture(scope="module")
def frames(spark, sf0001):
    t = Tables(spark, sf0001)
    cutoff = {r.model_name: r.cutoff for r in registry.production_runs(t.versions, t.runs).collect() if r.cutoff}
    return t.observations.toPandas(), t.incoming.toPandas(), cutoff


def test_drift_by_file_equals_plain_means(spark, sf0001, frames):
    observations, incoming, cutoff = frames
    found = {(r.model_name, r.source_file, r.feature): r for r in releases.feature_drift_by_source_file(spark, sf0001).collect()}
    groups = {k: g for k, g in incoming.groupby(["model_name", "source_file"]) if k[0] in cutoff}
    assert set(found) == {(*k, f) for k in groups for f in FEATURES}
    for (model, file), rows in groups.items():
        past = observations[(observations.model_name == model) & (observations.event_ts <= cutoff[model])]
        for f in FEATURES:
            (_, mb, sb), (n, mc, sc) = _profile(past[f].to_numpy(float)), _profile(rows[f].to_numpy(float))
            r = found[model, file, f]
            assert r.n == n and _close(r.current_mean, mc) and _close(r.current_stddev, sc)
            assert _close(r.drift, (abs(mc - mb) + abs(sc - sb)) / sb / 2 if sb else np.nan)


def test_distances_equal_the_largest_gap_between_shares(spark, sf0001, frames):
    observations, incoming, cutoff = frames
    found = {(r.model_name, r.feature): r for r in releases.distribution_drift(spark, sf0001).collect()}
    assert set(found) == {(m, f) for m in cutoff for f in FEATURES}
    for (model, f), r in found.items():
        b = observations[(observations.model_name == model) & (observations.event_ts <= cutoff[model])][f].to_numpy(float)
        c = incoming[(incoming.model_name == model) & (incoming.event_ts > cutoff[model])][f].to_numpy(float)
        b, c = np.sort(b[np.isfinite(b)]), np.sort(c[np.isfinite(c)])
        every = np.concatenate([b, c])
        gap = np.abs(np.searchsorted(b, every, "right") / len(b) - np.searchsorted(c, every, "right") / len(c)).max() if len(b) and len(c) else np.nan
        assert (r.baseline_n, r.current_n) == (len(b), len(c)) and _close(r.distance, gap)


def test_percentile_of_a_group_spread_over_many_ranges(spark, scratch):
    values = np.random.default_rng(4).integers(0, 500, 3000) / 7
    table = spark.createDataFrame([("a", float(v)) for v in values] + [("b", 2.0), ("b", 4.0)], "g string, v double").repartition(5)
    found = {r.g: r.percentile for r in distributions.percentile(table, ["g"], "v", 0.99, f"{scratch}/ranks").collect()}
    assert found == {"a": pytest.approx(np.percentile(values, 99)), "b": pytest.approx(3.98)}


def test_skew_uses_each_client_request_once(spark, sf0001, frames):
    observations, _, cutoff = frames
    t = Tables(spark, sf0001)
    scored = serving.score_requests(serving.dedupe_requests(t.requests), registry.production_coefficients(t.versions, t.coefficients))
    valid = scored.where("error is null or error = 'no_model'").select("request_id")
    sent = serving.dedupe_requests(t.requests).join(valid, "request_id").select("model_name", "ts", F.from_json(
        "payload", "dataframe_records array<struct<feature1 double, feature2 double, feature3 double>>").alias("p")).select(
        "model_name", "ts", F.explode("p.dataframe_records").alias("r")).select("model_name", "ts", "r.*").toPandas()
    found = {(r.model_name, r.feature): r for r in releases.training_serving_skew(spark, sf0001).collect()}
    assert set(found) == {(m, f) for m in cutoff for f in FEATURES} and any(r.records for r in found.values())
    for (model, f), r in found.items():
        now = sent[(sent.model_name == model) & (sent.ts > cutoff[model])]
        past = observations[(observations.model_name == model) & (observations.event_ts <= cutoff[model])]
        (_, mb, sb), (_, mc, sc) = _profile(past[f].to_numpy(float)), _profile(now[f].to_numpy(float))
        assert r.records == len(now) and _close(r.current_mean, mc) and _close(r.skew, (abs(mc - mb) + abs(sc - sb)) / sb / 2 if sb else np.nan)


def test_replay_compares_both_versions_on_every_record(spark, sf001, scratch):
    found = {r.model_name: r for r in releases.replay_candidate_job(spark, sf001, scratch).collect()}
    stored = spark.read.parquet(f"{scratch}/predictions").toPandas()
    pairs = {r.model_name: (r.challenger_version, r.champion_version) for r in champion_challenger_eval(spark, sf001).collect() if r.champion_version}
    assert found and set(found) <= set(pairs) and set(found) == set(stored.model_name)
    assert not stored.duplicated(["request_id", "position"]).any()
    for name, r in found.items():
        own = stored[stored.model_name == name]
        apart = (own.challenger - own.champion).abs()
        assert (r.challenger_version, r.champion_version) == pairs[name]
        assert (r.requests, r.records) == (own.request_id.nunique(), len(own))
        assert _close(r.p99_abs_diff, np.percentile(apart, 99)) and _close(r.max_abs_diff, apart.max()) and _close(r.mean_abs_diff, apart.mean())
