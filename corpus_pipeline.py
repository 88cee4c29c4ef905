"""From raw documents to training tokens: the stages of a corpus clean-up, in order.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the documents table
and ``folder`` holds the tables that the stages compare with (labels, benchmark). ``run``
writes every stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelherd.llm.decontamination import benchmark_overlaps
from modelherd.llm.line_dedup import drop_boilerplate
from modelherd.llm.near_duplicates import near_duplicates
from modelherd.llm.queries import severity_model, spelled_pieces, table
from modelherd.llm.scratch import written
from modelherd.llm.severity import score_severity


def _same_text(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on id and text, so that documents which share an id, or have none, are told apart."""
    found = found.withColumnsRenamed({"doc_id": "found id", "text_hash": "found hash"})
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found id"]) & (text_hash == found["found hash"]), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not more likely toxic than clean."""
    graded = score_severity(docs, severity_model(spark, folder), severity="expected severity", chance="toxic chance")
    return graded.where("`toxic chance` < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    return drop_boilerplate(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Documents without words are in no group and stay.
    """
    found = near_duplicates(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = found.where("n_shingles > 0").groupBy("group").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_hash", F.lit(True).alias("one"))
    first = first.unionByName(found.where("n_shingles = 0").select("doc_id", "text_hash", F.lit(False).alias("one")).distinct())
    kept = _same_text(docs, first.withColumnRenamed("one", "one of group"), "inner")
    copy = F.row_number().over(Window.partitionBy("found id", "found hash").orderBy("found id"))
    return kept.withColumn("copy number", copy).where("`copy number` = 1 or not `one of group`").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = benchmark_overlaps(docs, table(spark, folder, "benchmark"))
    return _same_text(docs, leaks.select("doc_id", "text_hash").distinct(), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with the model in the folder TOKENIZER_DIR."""
    return spelled_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the documents table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
