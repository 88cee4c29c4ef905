"""Token counts of texts, remembered by content digest and tokenizer version."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelherd.llm.scratch import written

if TYPE_CHECKING:
    import tokenizers

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
MOST_WORDS = 300_000
_SPLIT = re.compile(r"(?<=\S) (?=\S)")
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")
_counters: dict[str, Callable[[list[str]], list[int]]] = {}


def _splits_at_spaces(tokenizer: str) -> bool:
    """Whether no token of this tokenizer reaches over a single space into the word before it."""
    spec = json.loads(tokenizer)
    split = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", [])))


def _plain_counter(tokenizer: tokenizers.Tokenizer) -> Callable[[str], int | None]:
    """Counts the tokens of a word of Latin letters, with the space before it and perhaps one mark after it, and no others.

    The byte-level split always parts such a word into its letters and its mark. Given to the model
    directly they take a fraction of the time of a whole encoding with its offsets and masks.
    """
    tokens, split = tokenizer.model.tokenize, tokenizer.pre_tokenizer.pre_tokenize_str
    if any(_PLAIN.fullmatch("x" + t.content) for t in tokenizer.get_added_tokens_decoder().values()):
        return lambda word: None  # an added token may stand inside a plain word
    spelling = {code: split(chr(code))[0][0] for code in (ord(" "), *range(0xC0, 0x100))}

    def count(word: str) -> int | None:
        if found := _PLAIN.fullmatch(word):
            letters, mark = found.groups()
            return len(tokens(f" {letters}".translate(spelling))) + (len(tokens(mark)) if mark else 0)

    return count


def _counter(name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[int]:
        return [len(x) for i in range(0, len(texts), 5000) for x in tokenizer.encode_batch_fast(texts[i:i + 5000], add_special_tokens=False)]

    if not _splits_at_spaces(content.decode()):
        return encode

    count: dict[str, int] = {}
    plain = _plain_counter(tokenizer)

    def by_word(texts: list[str]) -> list[int]:
        """Each distinct word, with the space before it, is encoded once while it is remembered."""
        pieces = [_SPLIT.split(text) for text in texts]
        heads = [p[0] for p in pieces]
        if len(count) > MOST_WORDS:
            count.clear()
        words = {word for p in pieces for word in p[1:]} - count.keys()
        count.update((word, n) for word in words if (n := plain(word)))
        others = list(words - count.keys())
        count.update(zip(others, encode([" " + word for word in others])))
        return [first + sum(map(count.__getitem__, p[1:])) for first, p in zip(encode(heads), pieces)]

    return by_word


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row, whole texts without added special tokens.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` vocabulary that the driver can
    read; its content's digest is its version. ``cache`` is a shared Parquet folder, made when
    missing, with the counts known so far. Only distinct texts without a count for this
    version are encoded, and their counts are appended. A text is known by the first half of
    its SHA-256. Null texts count as empty; repeated rows and null ids stay. A write that was
    repeated after a failure does no harm, since equal entries are read as one.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    sent = spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if version not in _counters:
            _counters.clear()
            _counters[version] = _counter(tokenizer, sent.value)
        for batch in batches:
            counts, texts, size = [], [], 0
            for value in batch.column("text"):
                texts.append(value.as_py())
                size += len(texts[-1])
                if size > 1_000_000:
                    counts += _counters[version](texts)
                    texts, size = [], 0
            counts += _counters[version](texts)
            yield pa.RecordBatch.from_arrays([pa.array([version] * len(counts)), batch.column("digest"), pa.array(counts, pa.int64())],
                                             ["tokenizer", "digest", "n_tokens"])

    def known() -> DataFrame:
        try:
            stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], "digest binary, n_tokens bigint")
        return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.substring(F.unhex(F.sha2("text", 256)), 1, 16))
    missing = rows.select("digest", "text").join(known(), "digest", "left_anti").dropDuplicates(["digest"])
    missing.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return rows.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest").join(written(known(), "counts"), "digest").select("doc_id", "n_bytes", "n_tokens")
