"""Properties over generated inputs: upserts and profiles merge the same in any order."""

import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from modelherd.operators import profiles, quality

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
INC = ("obs_id long, model_name string, feature1 double, feature2 double, feature3 double, target double, "
       "event_ts timestamp, arrived_ts timestamp, source_file string")
OBS = ("obs_id long, model_name string, segment string, feature1 double, feature2 double, feature3 double, "
       "target double, event_ts timestamp")

values = st.one_of(st.none(), st.just(float("nan")), st.floats(-100, 100, allow_nan=False))
incoming_rows = st.lists(st.tuples(st.integers(0, 5), values, st.one_of(st.none(), st.integers(-3, 3)),
                                   st.integers(0, 4)), min_size=1, max_size=25)


def _incoming(spark, rows):
    data = [(oid, "m", f, 1.0, 2.0, None if t is None else float(t), T0, T0 + timedelta(hours=a), "f")
            for oid, f, t, a in rows]
    return spark.createDataFrame(data, INC)


def _rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()),
                  key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=incoming_rows, cut=st.integers(0, 25))
def test_upserts_in_two_batches_equal_one_batch(spark, rows, cut):
    obs = spark.createDataFrame([(i, "m", s, 1.0, 1.0, 1.0, 1.0, T0) for i, s in [(0, "a"), (1, None), (1, "b"), (9, "c")]],
                                OBS)
    first, second = rows[:cut], rows[cut:]
    once = quality.merge_upserts(obs, _incoming(spark, rows))
    staged = quality.merge_upserts(obs, _incoming(spark, first))
    twice = quality.merge_upserts(staged, _incoming(spark, second))
    assert _rows(once) == _rows(twice)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=st.lists(values, max_size=20), b=st.lists(values, max_size=20))
def test_profile_merge_matches_direct_profile(spark, a, b):
    schema = "model_name string, feature1 double"
    da = spark.createDataFrame([("m", v) for v in a] + [("k", 1.0)], schema)
    db = spark.createDataFrame([("m", v) for v in b] + [("j", 2.0)], schema)
    merged = {r.model_name: r for r in profiles.merge_profiles(profiles.feature_profile(da, ["feature1"]),
                                                                profiles.feature_profile(db, ["feature1"])).collect()}
    for r in profiles.feature_profile(da.unionByName(db), ["feature1"]).collect():
        g = merged[r.model_name]
        assert g.n == r.n
        for x, y in ((g.mean, r.mean), (g.stddev, r.stddev)):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
