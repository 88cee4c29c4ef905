"""One registry that training, serving and monitoring jobs share.

The registry's tables (runs, versions, coefficients, routes, and whatever a job reports) lie in
folders that are never changed once written. A commit is one small numbered file that says which
folders make up each table, so the changes of a job become visible together or not at all, and a
table that did not change costs nothing. Readers keep the snapshot they opened.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelherd.sources.sinks import table_overwrite
from modelherd.sources.tables import SCHEMAS, Tables, table_path

SHARED_TABLES = ("runs", "versions", "coefficients", "routes")
MOST_PARTS = 20


class CommitConflict(RuntimeError):
    """Another job has committed since the snapshot on which the changes are based."""


class Snapshot:
    """The registry as one commit left it; its tables are attributes."""

    def __init__(self, spark: SparkSession, number: int, note: str, parts: Mapping[str, list[str]]):
        self.spark, self.number, self.note, self.parts = spark, number, note, dict(parts)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.parts:
            raise AttributeError(name)
        reader = self.spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else self.spark.read
        return reader.parquet(*self.parts[name])

    def __contains__(self, name: str) -> bool:
        return name in self.parts

    def tables(self, root: str, **given: DataFrame) -> Tables:
        """The tables of the folder ``root``, with those of the registry in place of its own."""
        return Tables(self.spark, root, **{name: getattr(self, name) for name in SHARED_TABLES if name in self.parts}, **given)
