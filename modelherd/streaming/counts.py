"""Running count of new incoming rows per model, the trigger for retraining checks.

A stream-static join attaches each model's cut-off; the count per model is a
streaming aggregation whose state holds one row per model. Every micro-batch
writes the complete, monotonically growing counts under its batch folder; the
latest batch holds the current counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelherd.operators.monitoring import is_new
from modelherd.plans.monitor import Signals
from modelherd.session import fresh_dir
from modelherd.sources.sinks import table_exists, table_overwrite
from modelherd.sources.tables import INCOMING
from modelherd.streaming.common import batch_folder, file_stream, run_available, source_of, state_for


def stream_new_data_counts(spark: SparkSession, root: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per model in incoming: rows newer than its production training, counted as they arrive."""
    state, cutoffs = state_for(out or fresh_dir(spark, "stream-counts"), Signals(spark, root).cutoffs.select("model_name", "cutoff"))
    folder, glob = source_of(spark, root, "incoming")
    rows = file_stream(spark, folder, INCOMING, glob, max_files_per_trigger)
    counts = (rows.join(cutoffs, "model_name", "left").groupBy("model_name")
              .agg(F.count_if(is_new()).cast("bigint").alias("new_rows")))
    snapshots = f"{state}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        table_overwrite(batch, batch_folder(snapshots, batch_id))

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write)
                  .option("checkpointLocation", f"{state}/_checkpoint").trigger(availableNow=True).start())
    if not table_exists(spark, snapshots):
        return spark.createDataFrame([], "model_name string, new_rows bigint, has_new_data boolean")
    all_batches = spark.read.parquet(snapshots)
    latest = all_batches.agg(F.max("batch_id").alias("batch_id"))
    current = all_batches.join(latest, "batch_id", "left_semi")
    return current.select("model_name", "new_rows", (F.col("new_rows") > 0).alias("has_new_data"))
