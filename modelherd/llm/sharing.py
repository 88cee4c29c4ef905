"""Read-only objects sent once to every executor."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


def shared(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """A function that gives ``value`` in any task; its class travels along with it."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    held: list[Value] = []

    def get() -> Value:
        if not held:
            held.append(pickle.loads(sent.value))
        return held[0]

    return get
