"""Vectors compressed to a few bytes: each part becomes the index of its nearest codebook entry.

Components are whole numbers, so results are exact whatever the order of rows. Vectors are stored
in blocks, each dimension as a dictionary of its distinct values and one code per vector. The
squared difference of every distinct value to every entry is then computed once per block, and the
distance of a part is a sum of values looked up by code.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelherd.llm.scratch import written
from modelherd.llm.sharing import shared

BLOCK_ROWS = 4096


def _whole_components(vectors: pa.Array, scale: int, size: int) -> np.ndarray:
    """One row per vector of floor(scale * component), held within what exact sums of squares allow."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) != size * len(vectors) or len(set(np.diff(vectors.offsets.to_numpy()))) > 1:
        raise ValueError(f"every vector must have {size} components")
    most = math.isqrt((2**63 - 1) // size) // 2
    return np.clip(np.floor(values * scale), -most, most).astype(np.int64).reshape(-1, size)


def _blocks(rows: DataFrame, scale: int, size: int) -> DataFrame:
    """(ids, labels, first, values, codes): blocks of vectors; dimension d has values[first[d]:first[d + 1]]."""
    kinds = {f.name: f.dataType for f in rows.schema}
    schema = T.StructType([T.StructField("ids", T.ArrayType(kinds["id"])), T.StructField("labels", T.ArrayType(kinds["label"])),
                           T.StructField("first", T.BinaryType()), T.StructField("values", T.BinaryType()), T.StructField("codes", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                found = [np.unique(column, return_inverse=True) for column in _whole_components(part.column("vector"), scale, size).T]
                first = np.cumsum([0] + [len(values) for values, _ in found])
                one = lambda name: pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(name))
                packed = [first, np.concatenate([values for values, _ in found]), np.stack([codes for _, codes in found]).astype(np.uint16)]
                yield pa.RecordBatch.from_arrays([one("id"), one("label"), *[pa.array([x.tobytes()]) for x in packed]], schema.names)

    return rows.mapInArrow(pack, schema)


class _Block:
    def __init__(self, batch: pa.RecordBatch, row: int, codebooks: np.ndarray):
        read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_py(), kind)
        parts, entries, width = codebooks.shape
        first, values = read("first", np.int64), read("values", np.int64)
        codes = read("codes", np.uint16).reshape(parts * width, -1)
        self.nearest = np.empty((parts, codes.shape[1]), np.int64)
        self.distance = np.empty_like(self.nearest)
        self.columns = [values[first[d]:first[d + 1]][codes[d]] for d in range(parts * width)]
        for part in range(parts):
            total = np.zeros((codes.shape[1], entries), np.int64)
            for d in range(part * width, (part + 1) * width):
                table = (values[first[d]:first[d + 1], None] - codebooks[part, :, d - part * width]) ** 2
                total += table[codes[d]]
            self.nearest[part] = total.argmin(axis=1)
            self.distance[part] = np.take_along_axis(total, self.nearest[part][:, None], 1)[:, 0]


def _sums(blocks: DataFrame, codebooks: np.ndarray) -> list:
    """(part, entry, place, count, total) over all parts assigned to each entry."""
    books = shared(blocks.sparkSession, codebooks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books().shape
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                block = _Block(batch, row, books())
                for part in range(parts):
                    count[part] += np.bincount(block.nearest[part], minlength=entries)
                    for place in range(width):
                        total[part, :, place] += np.bincount(block.nearest[part], block.columns[part * width + place], entries).astype(np.int64)
        part, entry, place = (x.ravel() for x in np.indices(total.shape))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, place, np.repeat(count.ravel(), width), total.ravel())],
                                         ["part", "entry", "place", "count", "total"])

    found = blocks.mapInArrow(add, "part bigint, entry bigint, place bigint, count bigint, total bigint")
    return found.groupBy("part", "entry", "place").agg(F.sum("count").alias("count"), F.sum(F.col("total").cast("decimal(20, 0)")).alias("total")).collect()


def encode_vectors(rows: DataFrame, vector: str, vec_id: str = "vec_id", label: str = "label", parts: int = 8, entries: int = 16, rounds: int = 6,
                   scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """((id, label, code, error), codebooks): the code of every vector and its squared distance from it.

    Component x counts as floor(``scale`` * x); values whose squares could pass 64 bits in a sum
    count as the largest allowed (beyond 40,000 with 64 dimensions). Codebooks start from the vectors
    with the ``entries`` smallest ids and are refined ``rounds`` times; each entry becomes the
    floored mean of its parts, and ties go to the lower index. Vectors that are null or hold null
    or non-finite components are left out; the others need one length, which ``parts`` divides.
    ``codebooks`` has one table of entries per part and stays on the driver: its size is fixed.
    """
    usable = rows.select(F.col(f"`{vec_id}`").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    usable = usable.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    first = [r.id for r in usable.where("id is not null").select("id").distinct().orderBy("id").limit(entries).collect()]
    start = usable.where(F.col("id").isin(first)).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").collect() if first else []
    if not start:
        return usable.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")).limit(0), np.zeros((parts, 0, 0), np.int64)
    size = len(start[0].vector)
    if not size or size % parts:
        raise ValueError(f"{parts} equal parts cannot be cut from vectors of {size} components")
    codebooks = _whole_components(pa.array([r.vector for r in start], pa.list_(pa.float64())), scale, size).reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    blocks = written(_blocks(usable, scale, size), "vector-blocks")
    for _ in range(rounds):
        for r in _sums(blocks, codebooks):
            if r["count"]:
                codebooks[r.part, r.entry, r.place] = int(r.total) // r["count"]
    books = shared(rows.sparkSession, codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block, one = _Block(batch, row, books()), batch.slice(row, 1)
                codes = [x.tobytes().hex() for x in block.nearest.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([one.column("ids").flatten(), one.column("labels").flatten(), pa.array(codes), pa.array(block.distance.sum(axis=0))],
                                                 ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType for f in usable.schema}
    schema = T.StructType([T.StructField("id", kinds["id"]), T.StructField("label", kinds["label"]), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return blocks.mapInArrow(assign, schema), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the error of all vectors that share its label; nulls count as one label."""
    coded = written(coded, "vector-codes")
    total = written(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "same label")
    return coded.join(total, coded["label"].eqNullSafe(total["same label"]), "left").drop("same label")
