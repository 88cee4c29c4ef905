"""Batch ingestion of landed incoming files into observations.

Files are read with the declared schema. Bad rows go to a quarantine table with
their reason; re-deliveries are dropped; the rest are upserted by obs_id into a new
observations snapshot, which shares unchanged buckets with the one before. A ledger of ingested files makes a rerun over the
same files change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelherd.functions.columns import all_finite
from modelherd.operators import quality
from modelherd.session import fresh_dir
from modelherd.sources.registry_store import BucketedTable
from modelherd.sources.sinks import materialize, table_exists, table_overwrite
from modelherd.sources.tables import FEATURES, INCOMING, LABEL, OBSERVATIONS, table_path


def landing_report(incoming: DataFrame) -> DataFrame:
    """Per source_file: rows, quarantined, duplicates, superseded and applied counts.

    duplicates: good rows repeating another good row of the same file (k copies add
    k - 1). superseded: distinct good rows whose obs_id has another good row that
    arrived later (or at the same time with a greater target, nulls lowest).
    applied: the remaining distinct good rows.
    """
    cols = incoming.columns
    good = quality.good_rows(incoming)
    order = F.struct(F.col("arrived_ts"), F.col(LABEL))
    best = good.groupBy("obs_id").agg(F.max(order).alias("best"))
    distinct_good = good.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    marked = distinct_good.join(best, "obs_id", "inner").withColumn("superseded", order < F.col("best"))
    per_file_good = marked.groupBy("source_file").agg(
        F.sum("copies").alias("good"),
        F.count(F.lit(1)).alias("distinct_good"),
        F.count_if("superseded").alias("superseded"))
    totals = incoming.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~all_finite(FEATURES)).alias("quarantined"))
    j = totals.join(per_file_good, "source_file", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return j.select("source_file", z("rows").alias("rows"), z("quarantined").alias("quarantined"),
                    (z("good") - z("distinct_good")).alias("duplicates"), z("superseded").alias("superseded"),
                    (z("distinct_good") - z("superseded")).alias("applied"))


def stored_observations(spark: SparkSession, state: str) -> BucketedTable:
    """The observations that ingestion keeps under ``state``."""
    return BucketedTable(spark, f"{state}/observations", "obs_id")


def ingest(spark: SparkSession, landed: DataFrame, base_observations: DataFrame, state: str) -> DataFrame:
    """Ingest the landed rows of files not yet in the ledger under ``state``; returns the report.

    Only the buckets of observations that good rows fall into are written again, and without new
    rows nothing is.
    """
    ledger = f"{state}/ingested_files"
    rows = landed
    if table_exists(spark, ledger):
        rows = rows.join(spark.read.parquet(ledger), "source_file", "left_anti")
    work = f"{state}/work/{spark.sparkContext.applicationId}"
    table_overwrite(rows, f"{work}/landed")
    rows = spark.read.schema(INCOMING).parquet(f"{work}/landed")
    observations = stored_observations(spark, state)
    first = observations.read() is None
    if rows.isEmpty() and not first:
        return landing_report(rows)
    report = landing_report(rows)
    report = materialize(report, f"{work}/report")
    # One partition per landing file, replaced whole: a rerun after a failure rewrites the
    # partitions of the files it ingests instead of adding their bad rows again.
    (quality.quarantine_rows(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(f"{state}/quarantine"))
    if first:
        observations.replace(quality.merge_upserts(base_observations, rows), "start")
    else:
        observations.update(quality.good_rows(rows), "ingest", lambda old, new: quality.merge_upserts(base_observations.limit(0) if old is None else old, new))
    rows.select("source_file").distinct().write.mode("append").parquet(ledger)
    return report


def ingest_incoming_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the incoming table's landed rows into observations and report counts per file."""
    state = out or fresh_dir(spark, "ingest")
    landed = spark.read.schema(INCOMING).parquet(table_path(root, "incoming"))
    observations = spark.read.schema(OBSERVATIONS).parquet(table_path(root, "observations"))
    return ingest(spark, landed, observations, state)
