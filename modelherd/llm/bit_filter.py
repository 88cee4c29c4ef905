"""Fixed-size membership filters over 64-bit keys, built by Spark and sent to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelherd.llm.sharing import shared

PROBES = 3


@dataclass
class KeyFilter:
    """A Bloom filter: ``holds`` is true for every key put in and, by chance, for a few others."""

    cells: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for probe in range(PROBES):
            place = (keys >> np.uint64(19 * probe)) & np.uint64(64 * len(self.cells) - 1)
            found &= (self.cells[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
        return found


def key_filter(keys: DataFrame, bits: int) -> KeyFilter:
    """The filter of the bigint column ``key``, of 2 ** ``bits`` bits whatever the number of keys.

    Spark unites the bits, so the driver receives at most 2 ** (``bits`` - 6) cells. More keys
    only raise the share of others that the filter lets through. Keys must be well mixed.
    """
    places = F.array(*[F.shiftrightunsigned("key", 19 * probe).bitwiseAND((1 << bits) - 1) for probe in range(PROBES)])
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    cells = keys.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).cast("int").alias("cell")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return KeyFilter(out.view(np.uint64))


def rows_with_keys(rows: DataFrame, column: str, keys: DataFrame, bits: int = 26) -> DataFrame:
    """The rows whose bigint ``column`` is among ``keys``, and by chance a few others.

    Before a join with a large table this leaves out most rows that would find nothing, without moving them.
    Only the keys go to Python; texts beside them stay where they are.
    """
    held = shared(rows.sparkSession, key_filter(keys, bits))

    @F.arrow_udf("boolean")
    def known(values: pa.Array) -> pa.Array:
        return pa.array(held().holds(values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)))

    return rows.where(known(F.col(f"`{column}`")))
