"""Near-duplicate documents by a chosen-path similarity join over MinHash values.

Every distinct shingle set gets a MinHash sketch. Independent trees branch the sets by
minwise values: at each node two coordinates are chosen and a set goes to the child of
each of its two values. Small nodes are compared exhaustively on their sketches. Of larger
ones the copies of their first set are settled with it, and the others branch again. Sets
that a tree brings together and whose sketches leave a link possible form clusters; within
a cluster links are decided on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from modelherd.llm.bit_filter import rows_with_keys
from modelherd.llm.components import connected_components
from modelherd.llm.groups import whole_groups
from modelherd.llm.scratch import written
from modelherd.llm.words import mix, shingle_sets, text_blocks

TREES, BRANCHES, LEVELS = 4, 2, 3
DEPTH = 5
SKETCH = 128
COPY_CHANGES = 12
LEAF_SETS = 256
CLUSTER_SHINGLES = 1_000_000
TEXT_BYTES = 1 << 18
_COORDINATES = TREES * BRANCHES * LEVELS
_FACTORS = (mix(np.arange(1, SKETCH + _COORDINATES + 1, dtype=np.uint64)) | np.uint64(1))[:, None]
_SKETCH_FACTORS = (_FACTORS[:SKETCH] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_BRANCH_FACTORS = _FACTORS[SKETCH:]


def _minima(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The minwise value of each coordinate, one per factor."""
    if not len(values):
        return np.zeros(len(factors), factors.dtype)
    rows = 1024
    return np.min([(values[i:i + rows] * factors).min(axis=1) for i in range(0, len(values), rows)], axis=0)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, branches, sketches = [], [], [], []
            for _, data, bounds in text_blocks(batch.column("body"), TEXT_BYTES):
                for found in shingle_sets(data, bounds, words):
                    sizes.append(len(found))
                    keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                    branches.append(_minima(found, _BRANCH_FACTORS).astype(np.uint32).tobytes())
                    high = (found >> np.uint64(32)).astype(np.uint32)  # a sketch keeps one byte of each value, so half the bits will do
                    sketches.append(_minima(high, _SKETCH_FACTORS).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(branches, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "set_key", "branch", "sketch"])
    return run


def _child(level: int, tree: Column, branch: int, parent: Column) -> Column:
    """The node a set goes to at this level, by the minwise value of one chosen coordinate.

    Below the first ``LEVELS`` the coordinates are those of the sketch.
    """
    if level < LEVELS:
        value = F.substring("branch", (tree * BRANCHES * LEVELS + level * BRANCHES + branch) * 4 + 1, F.lit(4))
    else:
        value = F.substring("sketch", ((level - LEVELS) * TREES + tree) * BRANCHES + branch + 1, F.lit(1))
    return F.xxhash64(parent, tree, F.lit(level), F.lit(branch), value)


@F.pandas_udf(IntegerType())
def _changes(sketch: pd.Series, other: pd.Series) -> pd.Series:
    """The number of coordinates in which two sketches differ."""
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, SKETCH) for x in (sketch, other))
    return pd.Series(np.count_nonzero(a != b, axis=1).astype(np.int32))


def _compare_leaves(least: float):
    """Link the sets of each small node whose sketches agree in a share ``least`` of coordinates."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["node"]):
            node = frame["node"].to_numpy()
            sketch = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(-1, SKETCH)
            rows, pairs, lag = np.arange(len(node)), [], 1
            while len(rows := rows[rows + lag < len(node)]) and len(rows := rows[node[rows] == node[rows + lag]]):
                for some in np.array_split(rows, 1 + len(rows) // 100_000):
                    near = some[np.count_nonzero(sketch[some] == sketch[some + lag], axis=1) >= least * SKETCH]
                    pairs.append(np.stack([near, near + lag]))
                lag += 1
            root = np.arange(len(node))
            if pairs:
                a, b = np.concatenate(pairs, axis=1)
                while True:  # the smallest row of each linked group, by repeated minima
                    before = root.copy()
                    np.minimum.at(root, b, root[a])
                    np.minimum.at(root, a, root[b])
                    root = root[root]
                    if (root == before).all():
                        break
            keys = frame["set_key"].to_numpy()
            linked = np.flatnonzero(root != np.arange(len(node)))
            yield pd.DataFrame({"a": keys[linked], "b": keys[root[linked]]})
    return run


def _link_crowd(least: float):
    """Link the sets of one large node: search from each set over those not reached yet."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        sketch = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(-1, SKETCH)
        root, left, rest = np.arange(len(frame)), np.arange(len(frame)), sketch
        queue: list[int] = []
        while len(left):
            if queue:
                at = queue.pop()
            else:
                at, left, rest = left[0], left[1:], rest[1:]
            near = np.count_nonzero(rest == sketch[at], axis=1) >= least * SKETCH
            if near.any():
                root[left[near]] = root[at]
                queue += left[near].tolist()
                left, rest = left[~near], rest[~near]
        keys = frame["set_key"].to_numpy()
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": keys[linked], "b": keys[root[linked]]})
    return run


def _counted(nodes: DataFrame) -> DataFrame:
    """``nodes`` that hold several sets, with their counts.

    The counts are written first: a join of two plain exchanges lets adaptive execution
    split a node that very many sets share.
    """
    return nodes.join(written(nodes.groupBy("node").count().where("count > 1"), "node-counts"), "node")


def _candidate_links(sets: DataFrame, least: float) -> DataFrame:
    """Links that join every pair of sets which shares a node and may be similar enough.

    Sets of a large node that differ from its first set in at most ``COPY_CHANGES``
    coordinates need no more branching: whatever may be similar to one of them is within
    that many more changes of the first set than a link allows, and is linked with it here.
    The others branch again, so that sets which have only some passages in common come
    apart. A node most of whose sets may be similar to its first would hardly get smaller
    by branching; its sets are compared there, which is quick because most are linked.
    """
    reach = (1 - least) * SKETCH
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    root = sets.select("set_key", "branch", trees)
    first = F.explode(F.array(*[_child(0, F.col("tree"), j, F.lit(0)) for j in range(BRANCHES)]))
    nodes = root.select("set_key", "tree", first.alias("node"))
    members = written(_counted(nodes).join(sets.select("set_key", "branch", "sketch"), "set_key"), "path-nodes")
    leaf, copies, crowds = members.where(F.col("count") <= LEAF_SETS).select("node", "set_key", "sketch"), [], []
    for level in range(1, DEPTH):
        large = members.where(F.col("count") > LEAF_SETS).drop("count")
        firsts = written(large.groupBy("node").agg(F.min(F.struct("set_key", "sketch")).alias("first")), "node-firsts")
        if firsts.isEmpty():
            break
        large = written(large.join(firsts, "node").select(
            *large.columns, F.col("first.set_key").alias("b"), _changes("sketch", "first.sketch").alias("changes")), "large-nodes")
        copies.append(large.where(F.col("changes") <= reach + COPY_CHANGES).select(F.col("set_key").alias("a"), "b"))
        alike = written(large.groupBy("node").agg((2 * F.count_if(F.col("changes") <= reach) > F.count("*")).alias("alike")).where("alike"), "alike-nodes")
        others = large.where(F.col("changes") > COPY_CHANGES)
        crowds.append(others.join(alike, "node", "left_semi").select("node", "set_key", "sketch"))
        child = F.explode(F.array(*[_child(level, F.col("tree"), j, F.col("node")) for j in range(BRANCHES)]))
        nodes = others.join(alike, "node", "left_anti").select("set_key", "tree", "branch", "sketch", child.alias("node"))
        members = written(_counted(nodes), "path-nodes")
        leaf = leaf.unionByName(members.where(F.col("count") <= LEAF_SETS).select("node", "set_key", "sketch"))
    else:
        crowds.append(members.where(F.col("count") > LEAF_SETS).select("node", "set_key", "sketch"))
    if crowds:
        copies.append(reduce(DataFrame.unionByName, crowds).groupBy("node").applyInPandas(_link_crowd(least), "a binary, b binary"))
    compared = leaf.repartition("node").sortWithinPartitions("node").mapInPandas(_compare_leaves(least), "a binary, b binary")
    return reduce(DataFrame.unionByName, copies, compared)


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found.tobytes() for _, data, bounds in text_blocks(batch.column("body"), TEXT_BYTES) for found in shingle_sets(data, bounds, words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("cluster"), batch.column("set_key"), batch.column("weight"), pa.array(sets, pa.binary())],
                ["cluster", "set_key", "weight", "shingles"])
    return run


def _link_sets(percent: int):
    """Components of one group of full sets: search from each set over those not reached yet."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("set_key", ignore_index=True)
        sizes = frame["shingles"].map(len).to_numpy() // 8
        _, ids = np.unique(np.frombuffer(b"".join(frame["shingles"]), np.uint64), return_inverse=True)
        ends = np.cumsum(sizes)
        inside = np.zeros(len(ids), bool)
        root = np.arange(len(frame))
        left, left_ids = np.arange(len(frame)), ids
        queue: list[int] = []
        while len(left):
            if queue:
                at, origin = queue.pop()
            else:
                at, origin = left[0], left[0]
                left, left_ids = left[1:], left_ids[sizes[at]:]
                if not len(left):
                    break
            own = ids[ends[at] - sizes[at]:ends[at]]
            inside[own] = True
            starts = np.cumsum(sizes[left]) - sizes[left]
            common = np.add.reduceat(inside[left_ids], starts, dtype=np.int64)
            inside[own] = False
            near = 100 * common >= percent * (sizes[at] + sizes[left] - common)
            if near.any():
                root[left[near]] = origin
                queue += [(x, origin) for x in left[near]]
                left_ids = left_ids[np.repeat(~near, sizes[left])]
                left = left[~near]
        keys = frame["set_key"].to_numpy()
        return pd.DataFrame({"a": keys, "b": keys[root]})
    return run


def _link_large(sets: DataFrame, percent: int) -> DataFrame:
    """Components of clusters too large for one task, from bounded groups.

    Blocks of each cluster are linked by themselves, all together with the cluster's
    first set. What then hangs outside the cluster's largest component is compared with
    every block, so that no link between two components is missed.
    """
    link = _link_sets(percent)
    blocks = F.ceil(F.col("weight") / CLUSTER_SHINGLES).cast("int")
    sets = sets.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = sets.join(sets.groupBy("cluster").agg(F.min("set_key").alias("set_key")), ["cluster", "set_key"])
    together = sets.unionByName(first.drop("block").select("*", everywhere.alias("block"))).select("cluster", "block", "set_key", "shingles")
    inner = written(together.groupBy("cluster", "block").applyInPandas(link, "a binary, b binary"), "cluster-links")
    found = written(_labels(inner), "cluster-parts")
    placed = sets.join(found, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    sizes = placed.groupBy("cluster", "group").count()
    largest = sizes.groupBy("cluster").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    outside = placed.join(largest, "cluster").where("group != largest").drop("group", "largest")
    parts = outside.groupBy("cluster").agg(F.ceil(F.sum(F.length("shingles") / 8) / CLUSTER_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("set_key", F.lit(1)), "parts").cast("int").alias("part")
    pairs = (outside.drop("block").join(parts, "cluster").select("cluster", everywhere.alias("block"), part, "set_key", "shingles")
             .unionByName(sets.join(parts, "cluster").select(
                 "cluster", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "set_key", "shingles")))
    outer = pairs.groupBy("cluster", "block", "part").applyInPandas(link, "a binary, b binary")
    return _labels(inner.unionByName(outer))


def _labels(links: DataFrame) -> DataFrame:
    return connected_components(links).select(F.col("node").alias("set_key"), F.col("component").alias("group"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are linked by similarity.

    Two documents are linked when their sets' intersection is at least ``percent`` per
    cent of their union. Returns, per row of ``docs``, its id as ``doc_id``, its text's
    ``text_hash``, ``n_shingles``, the ``group`` of linked sets and the smallest id of the
    group as ``component_id``.

    A text with fewer words has its whole sequence as its one shingle. Null texts and texts
    without words have no shingles, are linked with nothing and have their own id. Repeated
    rows are copies like any other. A null id counts in its group but never names it while
    the group has another id. Other columns of ``docs`` play no part.

    A pair at the threshold of 80 per cent shares no node of any tree with a probability
    under 2 in 100,000, and less for more similar pairs; a link is also found through other
    members of its group. Links are decided on full sets, so none is added wrongly.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    source = source.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("body"))
    kind = source.schema["doc_id"].dataType.simpleString()
    sketched = written(source.mapInArrow(
        _sketches(words), f"doc_id {kind}, text_hash bigint, n_shingles bigint, set_key binary, branch binary, sketch binary"), "sketches")
    sets = written(sketched.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.first("n_shingles").alias("n_shingles"),
        F.first("branch").alias("branch"), F.first("sketch").alias("sketch")), "shingle-sets")
    share = percent / 100
    least = share - 4.5 * (share * (1 - share) / SKETCH) ** 0.5
    clusters = connected_components(_candidate_links(sets, least), "clusters")
    clusters = written(clusters.select(F.col("node").alias("set_key"), F.col("component").alias("cluster")).join(
        sets.select("set_key", "n_shingles", "sample.*"), "set_key"), "cluster-members")
    clusters = clusters.join(clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("weight")), "cluster")
    row = F.xxhash64("doc_id", "text_hash").alias("key")
    likely = rows_with_keys(source.select("*", row), "key", clusters.select(row))
    texts = likely.join(clusters, likely.doc_id.eqNullSafe(clusters.doc_id) & (likely.text_hash == clusters.text_hash))
    full = written(texts.select("cluster", "set_key", "weight", "body").mapInArrow(
        _full_sets(words), "cluster binary, set_key binary, weight bigint, shingles binary"), "full-sets")
    linked = (full.where(F.col("weight") <= CLUSTER_SHINGLES).groupBy("cluster").applyInPandas(_link_sets(percent), "a binary, b binary")
              .toDF("set_key", "group"))
    large = full.where(F.col("weight") > CLUSTER_SHINGLES)
    if large.limit(1).count():
        linked = linked.unionByName(_link_large(large, percent))
    labelled = sketched.select("doc_id", "text_hash", "n_shingles", "set_key").join(linked.distinct(), "set_key", "left")
    labelled = written(labelled.withColumn("group", F.coalesce("group", "set_key")).drop("set_key"), "labelled")
    lowest = labelled.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(lowest, "group", "left").select(
        "doc_id", "text_hash", "n_shingles", "group",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
