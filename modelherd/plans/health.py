"""One health row per model, joining registry, monitoring and serving signals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelherd.operators import serving
from modelherd.plans.monitor import Signals


def model_health_report(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Per model in runs: production version, age, drift score, degradation, serving volume and
    error rate, and the retraining decision."""
    s = Signals(spark, root)
    t = s.t
    served = serving.serve(t.requests, t.routes, t.versions, t.coefficients)
    traffic = served.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "error").alias("errors"))
    out = s.frame(as_of).join(traffic, "model_name", "left")
    requests = F.coalesce(F.col("requests"), F.lit(0)).cast("bigint")
    return out.select("model_name", "production_version", "age_days", "drift_score", "degraded",
                      requests.alias("requests"), F.when(requests > 0, F.col("errors") / requests).alias("error_rate"),
                      "retrain")
