"""Queries over a folder of text tables, each the whole result of one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelherd.llm.decontamination import benchmark_overlaps
from modelherd.llm.line_dedup import drop_boilerplate
from modelherd.llm.near_duplicates import near_duplicates
from modelherd.llm.nearest import nearest_neighbours
from modelherd.llm.phrases import collocations
from modelherd.llm.pieces import decode_pieces, encode_pieces
from modelherd.llm.quality import quality_scores
from modelherd.llm.repeated_text import remove_repeated_text
from modelherd.llm.severity import SeverityModel, fit_severity, labelled_texts, score_severity
from modelherd.llm.token_counts import count_tokens
from modelherd.llm.url_filter import judge_urls
from modelherd.llm.vector_codes import codebook_digest, encode_vectors, with_label_error
from modelherd.session import fresh_dir

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their three-word shingles."""
    found = near_duplicates(table(spark, folder, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across its source."""
    found = drop_boilerplate(table(spark, folder, "documents"), dropped="n_dropped_lines")
    return found.select("doc_id", "source", "text", "n_dropped_lines")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by rule or through its redirects and canonical links."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the place and extent of the overlap."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_hash")


def severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Grades: 0 not toxic, 1 toxic, 2 clearly toxic."""
    return fit_severity(labelled_texts(table(spark, folder, "documents"), table(spark, folder, "labels"), "toxic"), split_top=True)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document and whether it is more likely toxic than not."""
    found = score_severity(table(spark, folder, "documents").select("doc_id", "text"), severity_model(spark, folder))
    return found.select("doc_id", "severity", "chance", (F.col("chance") >= 0.5).alias("toxic"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    ``tokenizers`` is the folder with the vocabulary (default: TOKENIZER_DIR); without a
    ``cache`` folder the counts start from an empty one.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = count_tokens(table(spark, folder, "documents"), path, cache or fresh_dir(spark, "token-counts"))
    return found.withColumn("over_limit", F.col("n_tokens") > 512)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by inner product."""
    return nearest_neighbours(table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and whether they spell its text again."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return spelled_pieces(table(spark, folder, "documents"), path)


def spelled_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, same_text): the ids of each text and whether they spell it again."""
    encoded = encode_pieces(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), model)
    return decode_pieces(encoded, model).select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), (F.col("decoded") == F.col("text")).alias("same_text"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur again."""
    found = remove_repeated_text(table(spark, folder, "documents"), length=400)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases that occur most above chance, with exact counts."""
    return collocations(table(spark, folder, "documents")).withColumnRenamed("group", "lang")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all embeddings, their errors, and the digest of the codebooks they refer to."""
    coded, codebooks = encode_vectors(table(spark, folder, "embeddings"), "embedding")
    found = with_label_error(coded).withColumn("codebooks_sha256", F.lit(codebook_digest(codebooks)))
    return found.select(F.col("id").alias("vec_id"), "code", "error", "label_error", "codebooks_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of the ids."""
    found = quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), "crc32(cast(doc_id as string)) % 5 = 0")
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
