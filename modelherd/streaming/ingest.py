"""Continuous ingestion of landed incoming rows into observations.

Each micro-batch writes its bad rows (with the reason) to the quarantine and its
good rows to an upsert log, both in a folder named by the batch id, so a batch
replayed after a failure overwrites its own output and nothing is applied twice.
The observations table is the base table merged with the whole upsert log by
obs_id, the latest arrival winning; because that merge is order-independent, the
result does not depend on how rows were cut into batches or in which order they
landed. ``compact`` writes the merged table as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelherd.operators import quality
from modelherd.session import fresh_dir
from modelherd.sources.sinks import table_exists, table_overwrite
from modelherd.sources.tables import INCOMING, OBSERVATIONS, table_path
from modelherd.sources.versions import next_snapshot
from modelherd.streaming.common import batch_folder, file_stream, run_available, source_of


def start_ingest(spark: SparkSession, landed: DataFrame, state: str):
    """Start the ingest stream over ``landed`` rows; outputs and checkpoint live under ``state``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*INCOMING.fieldNames())
        table_overwrite(quality.quarantine_rows(rows), batch_folder(f"{state}/quarantine", batch_id))
        table_overwrite(quality.good_rows(rows), batch_folder(f"{state}/upserts", batch_id))

    return (landed.writeStream.foreachBatch(apply)
            .option("checkpointLocation", f"{state}/_checkpoint")
            .trigger(availableNow=True).start())


def _compactions(spark: SparkSession, state: str) -> tuple[str | None, int]:
    """Path of the newest compacted snapshot and the last batch id it holds (-1 if none)."""
    marks = f"{state}/compactions"
    if not table_exists(spark, marks):
        return None, -1
    last = spark.read.parquet(marks).orderBy(F.col("through_batch").desc()).first()
    return last["snapshot"], last["through_batch"]


def observations_view(spark: SparkSession, base: DataFrame, state: str) -> DataFrame:
    """The observations table: the newest compacted snapshot (or ``base``) merged with the
    upserts of the batches that came after it."""
    snapshot, through = _compactions(spark, state)
    start = spark.read.parquet(snapshot) if snapshot else base
    upserts = f"{state}/upserts"
    if not table_exists(spark, upserts):
        return quality.merge_upserts(start, spark.createDataFrame([], INCOMING))
    newer = spark.read.parquet(upserts).where(F.col("batch_id") > through).select(*INCOMING.fieldNames())
    return quality.merge_upserts(start, newer)


def quarantine_view(spark: SparkSession, state: str) -> DataFrame:
    path = f"{state}/quarantine"
    schema = T.StructType([*INCOMING.fields, T.StructField("reason", T.StringType())])
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def compact(spark: SparkSession, base: DataFrame, state: str) -> str:
    """Write the merged observations as a new snapshot, record the last batch it holds, and
    return its path; later reads merge only the batches after it."""
    snapshot, done = _compactions(spark, state)
    start = spark.read.parquet(snapshot) if snapshot else base
    upserts = f"{state}/upserts"
    through = done
    newer = spark.createDataFrame([], INCOMING)
    if table_exists(spark, upserts):
        log = spark.read.parquet(upserts)
        top = log.agg(F.max("batch_id")).first()[0]
        through = done if top is None else int(top)
        newer = log.where((F.col("batch_id") > done) & (F.col("batch_id") <= through)).select(*INCOMING.fieldNames())
    path = next_snapshot(spark, f"{state}/observations")
    table_overwrite(quality.merge_upserts(start, newer), path)
    spark.createDataFrame([(path, through)], "snapshot string, through_batch bigint") \
        .write.mode("append").parquet(f"{state}/compactions")
    return path


def stream_ingest_incoming(spark: SparkSession, root: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the incoming table as a stream and return the observations table once all rows are in."""
    state = out or fresh_dir(spark, "stream-ingest")
    folder, glob = source_of(spark, root, "incoming")
    landed = file_stream(spark, folder, INCOMING, glob, max_files_per_trigger)
    run_available(start_ingest(spark, landed, state))
    base = spark.read.schema(OBSERVATIONS).parquet(table_path(root, "observations"))
    return spark.read.parquet(compact(spark, base, state))
