"""Joins of large row tables with small per-model tables.

A per-model table (coefficients, cut-offs, routes, settings) has one row per model,
so its size grows with the number of models, not with the data. It is broadcast only
after its size is measured: its row count times Spark's estimate of a row's width
must fit ``spark.sql.autoBroadcastJoinThreshold``. Beyond that the join stays a
sort-merge join, whose skewed partitions adaptive execution splits at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _threshold_bytes(df: DataFrame) -> int:
    text = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    jvm = df.sparkSession.sparkContext._jvm
    return int(jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(text))


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when its size fits the limit, else ``df`` unchanged.

    The size is the planner's estimate when that already fits, and otherwise the
    counted rows (at most limit / width + 1 are read) times the row width.
    """
    limit = _threshold_bytes(df) if max_bytes is None else max_bytes
    if limit <= 0:
        return df
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if estimate <= limit:
        # The planner's estimate (file sizes, without statistics) never undercounts these plans.
        return F.broadcast(df)
    width = max(1, int(df._jdf.schema().defaultSize()))
    max_rows = limit // width
    if max_rows < 1:
        return df
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
