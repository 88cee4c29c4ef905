"""Dates, hours, windows and parsed training times are UTC whatever the session time zone."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelherd.plans import monitor, registry, serving


def _instants(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields]
    return sorted(map(str, df.select(*cols).collect()))


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    queries = [monitor.daily_drift_trend, monitor.retrain_due, registry.run_metadata_export,
               serving.approx_latency_percentiles, serving.serving_metrics]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [_instants(q(spark, sf0001)) for q in queries]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = [_instants(q(spark, sf0001)) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
