"""Exact ranks and distribution distances per group, also for groups too large for one task.

Distinct values are sorted over all tasks by range. Running counts are taken within each range
and shifted by what lies in the ranges before it, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelherd.sources.sinks import materialize


def running_counts(rows: DataFrame, groups: Sequence[str], value: str, counts: Sequence[str], scratch: str) -> DataFrame:
    """One row per group and distinct ``value``: for each of ``counts`` its sum over values up to this one."""
    each = rows.groupBy(*groups, value).agg(*[F.sum(c).alias(c) for c in counts])
    placed = materialize(each.repartitionByRange(*groups, value).withColumn("place", F.spark_partition_id()), scratch)
    earlier = Window.partitionBy(*groups).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*groups, "place").agg(*[F.sum(c).alias(c) for c in counts]).select(
        *groups, "place", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c} before") for c in counts])
    within = Window.partitionBy(*groups, "place").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = placed.select(*groups, "place", value, *[F.sum(c).over(within).alias(c) for c in counts])
    return running.join(before, [*groups, "place"]).select(*groups, value, *[(F.col(c) + F.col(f"{c} before")).alias(c) for c in counts])


def distances(values: DataFrame, groups: Sequence[str], scratch: str) -> DataFrame:
    """The greatest difference between the two distributions of ``value``, told apart by the boolean ``current``.

    Returns the groups with baseline_n, current_n and distance (null when a side has no value).
    """
    sides = values.select(*groups, "value", (~F.col("current")).cast("bigint").alias("b"), F.col("current").cast("bigint").alias("c"))
    totals = sides.groupBy(*groups).agg(F.sum("b").alias("baseline_n"), F.sum("c").alias("current_n"))
    apart = F.abs(F.try_divide(F.col("b"), F.col("baseline_n")) - F.try_divide(F.col("c"), F.col("current_n")))
    return running_counts(sides, groups, "value", ["b", "c"], scratch).join(totals, list(groups)).groupBy(*groups, "baseline_n", "current_n").agg(
        F.max(apart).alias("distance"))


def percentile(values: DataFrame, groups: Sequence[str], value: str, share: float, scratch: str) -> DataFrame:
    """(groups, percentile): the exact value at ``share`` of the ranks, interpolated between neighbours."""
    totals = values.groupBy(*groups).agg(F.count(value).alias("all"))
    ranked = running_counts(values.where(F.col(value).isNotNull()).withColumn("rows", F.lit(1)), groups, value, ["rows"], scratch).join(totals, list(groups))
    rank = F.lit(share) * (F.col("all") - 1)
    low, high = (F.min(F.when(F.col("rows") > edge(rank), F.col(value))) for edge in (F.floor, F.ceil))
    found = ranked.groupBy(*groups, "all").agg(low.alias("low"), high.alias("high"))
    return found.select(*groups, (F.col("low") + (rank - F.floor(rank)) * (F.col("high") - F.col("low"))).alias("percentile"))
