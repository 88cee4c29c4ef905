"""Intermediate tables in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from modelherd.session import fresh_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Every call takes a folder of its own, which stays until the cluster's clean-up of
    ``spark.checkpoint.dir`` removes it, because later plans may still read it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
