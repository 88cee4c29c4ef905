"""Shared pieces of the streaming jobs: file sources with declared schemas, per-batch output
folders that make replays idempotent, and running a query to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from modelherd.sources.sinks import materialize, table_exists


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of the files landing in ``folder`` (optionally only names matching ``glob``).

    The schema is declared, so a new file can never change column types mid-stream.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def batch_folder(base: str, batch_id: int) -> str:
    """Output folder of one micro-batch; a replay of the batch overwrites exactly this folder."""
    return f"{base}/batch_id={batch_id}"


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything that was there when it started."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def source_of(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter that select table ``name`` of a folder of Parquet tables.

    A table stored as a folder of part files is streamed file by file; a table stored
    as one file is selected from its parent folder by name.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, None
    return root.rstrip("/"), f"{name}.parquet"


def state_for(state: str, settings: DataFrame) -> tuple[str, DataFrame]:
    """The folder under ``state`` for a stream with these per-model settings, and the settings as stored there.

    Cut-offs and coefficients decide what earlier batches counted. A stream started again with
    the same settings continues; after a model was retrained it starts over in a new folder.
    """
    spark = settings.sparkSession
    digest = settings.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*settings.columns)).alias("x")).first()
    folder = f"{state}/settings={digest['n']}-{(digest['x'] or 0) % 2**64:016x}"
    path = f"{folder}/settings"
    return folder, spark.read.parquet(path) if table_exists(spark, f"{path}/_SUCCESS") else materialize(settings, path)
