"""Approximate nearest neighbours: inverted lists scanned by an adaptive number of dimensions.

Vectors are turned by one random rotation, so that any first d of their D dimensions are a
random sample of the squared distance. A list is scanned in blocks of columns for all queries
that read it; after each block a candidate is dropped when its partial distance is too large for
the whole distance to be among the nearest, at a chosen number of standard deviations. How far
the nearest can be at most is known from the vectors that the index was fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelherd.llm.scratch import written
from modelherd.llm.sharing import shared

SAMPLE = 20_000
COLUMNS = 16
LIST_ROWS = 1_000
BLOCK_ROWS = 50_000
BLOCK_PAIRS = 500_000
DENSE = 0.1
DEVIATIONS = 3.0


@dataclass
class Index:
    """``turn`` rotates vectors that carry one more dimension, which makes the nearest by
    distance the largest by inner product: the square root of ``reach`` less the squared length."""

    turn: np.ndarray
    centres: np.ndarray
    reach: float
    probes: int
    known: np.ndarray  # vectors of different ids, turned
    owner: np.ndarray  # and the list of each

    def placed(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.reach - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.turn

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.turn[:-1]

    def lists(self, turned: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` lists nearest to each vector, nearest first."""
        distance = (self.centres ** 2).sum(axis=1) - 2 * turned @ self.centres.T
        return np.argsort(distance, axis=1, kind="stable")[:, :count]

    def bounds(self, turned: np.ndarray, lists: np.ndarray, top: int) -> np.ndarray:
        """A squared distance within which each query finds more than ``top`` vectors in the lists it reads.

        It is that of the known vector at twice that rank, as the scan may wrongly drop a few.
        """
        rank = 2 * top
        if len(self.known) <= rank:
            return np.full(len(turned), np.inf)
        own, found = (turned ** 2).sum(axis=1), []
        length = (self.known ** 2).sum(axis=1)
        for low in range(0, len(turned), 128):
            some = turned[low:low + 128]
            read = np.zeros((len(some), len(self.centres)), bool)
            np.put_along_axis(read, lists[low:low + 128], True, axis=1)
            far = np.where(read[:, self.owner], length - 2 * some @ self.known.T, np.inf)
            found.append(np.partition(far, rank, axis=1)[:, rank])
        return (np.concatenate(found) + own) * 1.0001 + 1e-5 * (self.reach + own)


def _fit(sample: np.ndarray, ids: np.ndarray, rows: int, reach: float, top: int, recall: float) -> Index:
    """Rotation and list centres from the sample, and the lists to read for the recall wanted.

    The lists to read are counted on the sample: how far down a query's order of lists its
    true neighbours lie.
    """
    draw = np.random.default_rng(7)
    width = sample.shape[1] + 1
    turn, _ = np.linalg.qr(draw.standard_normal((width, width)))
    count = int(np.clip(rows // LIST_ROWS, 1, min(1024, len(sample))))
    index = Index(turn, np.zeros((count, width)), reach, count, np.zeros((0, width)), np.zeros(0, int))
    turned = index.placed(sample)
    index.centres = turned[draw.choice(len(turned), count, replace=False)]
    for _ in range(8):
        owner = index.lists(turned, 1)[:, 0]
        sums = np.zeros_like(index.centres)
        np.add.at(sums, owner, turned)
        sizes = np.bincount(owner, minlength=count)
        index.centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], index.centres)
    owner = index.lists(turned, 1)[:, 0]
    different = np.unique(ids, return_index=True)[1]
    index.known, index.owner = turned[different], owner[different]
    tries = sample[:500]
    near = np.argsort(-(tries @ sample.T), axis=1)[:, 1:top + 1]
    place = np.argsort(index.lists(index.asked(tries), count), axis=1)
    depth = np.sort(np.take_along_axis(place, owner[near], axis=1).ravel())
    if len(depth):
        index.probes = int(depth[min(len(depth) - 1, int(np.ceil(recall * len(depth))))]) + 1
    return index


def _near_pairs(asked: np.ndarray, held: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Query and vector of the pairs that no column block shows to be farther apart than the query's bound.

    While many pairs are left a block is one matrix product, after that the pairs are followed singly.
    """
    width, pairs = held.shape[1], None
    partial = np.zeros((len(asked), len(held)), np.float32)
    for low in range(0, width, COLUMNS):
        high = min(width, low + COLUMNS)
        a, b = asked[:, low:high], held[:, low:high]
        most = bound * (1.0 if high == width else min(1.0, high / width * (1 + DEVIATIONS / np.sqrt(high)) ** 2))
        if pairs is None:
            partial += (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
            stay = partial <= most[:, None]
            if high == width or np.count_nonzero(stay) < DENSE * stay.size:
                pairs, partial = np.nonzero(stay), partial[stay]
        else:
            partial += ((a[pairs[0]] - b[pairs[1]]) ** 2).sum(axis=1)
            stay = partial <= most[pairs[0]]
            pairs, partial = (pairs[0][stay], pairs[1][stay]), partial[stay]
    return pairs


def _scan(top: int):
    """The nearest vectors of one block of a list to each query that reads the list."""
    def run(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(queries) and len(vectors):
            ids, names = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
            original, wanted = (np.array(x["vector"].tolist(), np.float32) for x in (vectors, queries))
            held, asked = (np.array(x["turned"].tolist(), np.float32) for x in (vectors, queries))
            bound = queries["bound"].to_numpy()
            step = max(1, BLOCK_PAIRS // len(ids))
            for low in range(0, len(names), step):
                query, near = _near_pairs(asked[low:low + step], held, bound[low:low + step])
                query = query + low
                other = ids[near] != names[query]
                query, near = query[other], near[other]
                score = np.concatenate([(original[near[k:k + BLOCK_PAIRS // 10]].astype(np.float64) * wanted[query[k:k + BLOCK_PAIRS // 10]]).sum(axis=1)
                                        for k in range(0, len(near), BLOCK_PAIRS // 10)] or [np.zeros(0)])
                order = np.lexsort((ids[near], -score, query))
                query, near, score = query[order], near[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < top
                out.append(pd.DataFrame({"query_id": names[query[best]], "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(out)
    return run


def nearest_neighbours(vectors: DataFrame, is_query: str, top: int = 20, recall: float = 0.97,
                       vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``top`` vectors with the largest inner product to each query, itself left out.

    ``is_query`` is an SQL condition on ``vec_id``. Returns query_id, rank from 1, vec_id and
    score, the inner product in double precision; ties go to the smaller vec_id. The index is
    fitted on at most ``SAMPLE`` vectors and holds every vector; ``recall`` is the share of
    true neighbours that lie in the lists read, as counted on the sample.

    Vectors that are null, zero, of another length than the first of the sample or hold null
    or non-finite values take no part, nor do rows with a null id. A repeated id counts as
    one candidate per different score.
    """
    spark = vectors.sparkSession
    wide = F.col(f"`{embedding}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{vec_id}`").cast("bigint").alias("vec_id"), wide.alias("vector")).where("vec_id is not null and vector is not null")
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).withColumn(
        "length", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).where("length > 0")
    picked = [(r.vec_id, r.vector) for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").collect()]
    picked = [(i, x) for i, x in picked if len(x) == len(picked[0][1])]
    sample = np.array([x for _, x in picked])
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not len(sample):
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == sample.shape[1])
    total, reach = rows.agg(F.count("*"), F.max("length")).first()
    index_of = shared(spark, _fit(sample, np.array([i for i, _ in picked]), total, reach, top, recall))

    def place(asked: bool):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    index, given = index_of(), np.array(frame["vector"].tolist())
                    turned = index.asked(given) if asked else index.placed(given)
                    lists = index.lists(turned, index.probes if asked else 1)
                    placed = frame[["vec_id", "vector"]].assign(turned=list(turned.astype(np.float32)), lists=list(lists))
                    yield placed.assign(bound=index.bounds(turned, lists, top)) if asked else placed
        return run

    fields = "vec_id bigint, vector array<float>, turned array<float>, lists array<bigint>"
    held = written(rows.mapInPandas(place(False), fields).withColumn("list", F.col("lists")[0]).drop("lists"), "vector-lists")
    blocks = held.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    held = held.join(F.broadcast(blocks), "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))  # at most 1024 lists
    asked = rows.where(is_query).mapInPandas(place(True), f"{fields}, bound double").select(F.col("vec_id").alias("query_id"), "vector", "turned", "bound", F.explode("lists").alias("list"))
    asked = asked.join(F.broadcast(blocks.toDF("list", "parts")), "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("block"), "query_id", "vector", "turned", "bound")
    found = asked.groupBy("list", "block").cogroup(held.groupBy("list", "block")).applyInPandas(_scan(top), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
