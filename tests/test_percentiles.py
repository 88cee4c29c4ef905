"""Approximate latency percentiles stay within one percent of rank of the exact ones."""

from pyspark.sql import functions as F

from modelherd.functions.columns import MICROS_PER_HOUR, utc_floor
from modelherd.plans import serving
from modelherd.sources.tables import Tables


def test_hourly_percentiles_within_rank_bounds(spark, sf001):
    got = serving.approx_latency_percentiles(spark, sf001).collect()
    reqs = (Tables(spark, sf001).requests.dropDuplicates(["request_id"]).where(F.col("latency_ms").isNotNull())
            .select("model_name", utc_floor("ts", MICROS_PER_HOUR).alias("h"), "latency_ms").collect())
    groups = {}
    for r in reqs:
        groups.setdefault((r.model_name, r.h), []).append(r.latency_ms)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.model_name, r.hour_start)])
        assert r.n == len(values)
        assert r.p50 <= r.p95 <= r.p99
        n = len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = values[max(0, int((q - 0.01) * (n - 1)))]
            hi = values[min(n - 1, -(-int(round((q + 0.01) * (n - 1) * 1e6)) // 1_000_000))]
            assert lo <= v <= hi
