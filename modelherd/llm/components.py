"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelherd.llm.scratch import written


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """(node, component) for every node of ``links``, whose two columns name linked nodes.

    The component is its smallest node. Each round hangs the larger neighbours of every
    node on its smallest neighbour, then the smaller ones, until nothing changes; the
    number of rounds grows with the logarithm of the longest chain. Minima are combined
    before they are shuffled, and each round is written to the shared folder. Null nodes
    and links of a node with itself are left out.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    table = written(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), label)
    before = _fingerprint(table)
    while before[0]:
        both = table.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            table.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(least.select("high", F.col("least").alias("low"))))
        table = written(small.distinct(), label)
        after = _fingerprint(table)
        if after == before:
            break
        before = after
    return (table.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(table.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
