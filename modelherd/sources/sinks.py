"""Writers. Every job writes new folders; nothing overwrites a table it is reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                    few_rows: bool = False) -> None:
    """Replace the table at ``path`` (the folder is written whole by one job).

    Partitioned rows are first brought together by partition, so that a small one becomes one
    file; a hot one is split into several again. Where each partition has only a ``few_rows``,
    the folders are what takes time, and they are dealt over all tasks (see :func:`over_tasks`).
    """
    if partition_by:
        df = over_tasks(df, *partition_by) if few_rows else df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def over_tasks(df: DataFrame, *columns: str) -> DataFrame:
    """``df``, of few rows per value of ``columns``, dealt over as many tasks as a shuffle has partitions.

    For tables with a folder per value: making a folder takes longer than writing its rows, but
    adaptive execution goes by bytes and would leave thousands of them to one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table (any file that Spark can list)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str], fmt: str = "parquet",
               partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in the table.

    The anti-join makes a rerun with the same rows append nothing, which is what
    lets a job that failed half-way simply be run again.
    """
    fresh = df
    if table_exists(spark, path):
        existing = spark.read.format(fmt).load(path).select(*key).distinct()
        fresh = df.join(existing, on=key, how="left_anti")
    writer = fresh.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row with all fields, null ones too, replacing an earlier export at the same path."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None, few_rows: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` in the shared folder and read it back with the same schema.

    This cuts the lineage (later actions read the written files instead of recomputing
    the plan) and works for empty results, whose files carry no schema to infer. See
    :func:`table_overwrite` for partitions of ``few_rows``.
    """
    table_overwrite(df, path, partition_by=partition_by, few_rows=few_rows)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def predictions_sink(scored: DataFrame, path: str, features: list[str], label: str = "target",
                     prediction: str = "prediction", fmt: str = "parquet",
                     partition_by: list[str] | None = None) -> None:
    """Replace ``<path>/predictions`` with (features array, label, prediction) rows.

    The feature columns are packed into one ``array<double>`` so the file stays
    readable by any format, including those that cannot hold Spark's vector type.
    """
    keep = list(partition_by or [])
    out = scored.select(*keep, F.array(*[F.col(f).cast("double") for f in features]).alias("features"),
                        label, prediction)
    table_overwrite(out, f"{path}/predictions", fmt, partition_by=partition_by)
