"""Documents that contain benchmark items, found by spaced seeds.

A seed hashes the words under a fixed mask and ignores those between, so a changed word
spoils only the seeds that look at it. Where a document and a benchmark item share a seed
they are laid over each other and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelherd.llm.sharing import shared
from modelherd.llm.words import mix, text_blocks, word_hashes

MASKS = ("11111", "110111", "1101011", "11001011", "1010010011")
BLOCK_WORDS = 1_000_000
_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_ODD = mix(np.arange(1, 11, dtype=np.uint64)) | np.uint64(1)


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    keys = np.zeros(max(0, len(words) - len(mask) + 1), np.uint64)
    for k in (k for k, x in enumerate(mask) if x == "1"):
        keys += words[k:k + len(keys)] * _ODD[k]
    return mix(keys)


class _Items:
    """Words and sorted seeds of one block of benchmark items."""

    def __init__(self, ids: list, texts: list[bytes]):
        column = pa.array([b"\n".join(texts)], pa.binary())
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        data = np.frombuffer(column.buffers()[2], np.uint8)
        bounds[-1] = len(data)
        self.ids = ids
        self.words, self.starts = word_hashes(data, bounds)
        self.sizes = np.diff(self.starts)
        item = np.repeat(np.arange(len(ids)), self.sizes)
        self.seeds = []
        for mask in MASKS:
            keys = _seeds(self.words, mask)
            at = np.flatnonzero(item[:len(keys)] == item[len(mask) - 1:len(mask) - 1 + len(keys)])
            at = at[np.argsort(keys[at], kind="stable")]
            seen = np.zeros(1 << 22, bool)
            seen[(keys[at] >> np.uint64(42)).astype(np.int64)] = True
            self.seeds.append((keys[at], at, seen))
        self.item = item

    def overlaps(self, words: np.ndarray, bounds: np.ndarray, span: int, share: float) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word, equal words, compared words), the best place of each text and item."""
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        places = []
        for mask, (keys, at, seen) in zip(MASKS, self.seeds):
            own = _seeds(words, mask)
            hits = np.flatnonzero(seen[(own >> np.uint64(42)).astype(np.int64)])
            low, high = np.searchsorted(keys, own[hits]), np.searchsorted(keys, own[hits], "right")
            count = high - low
            origin = np.repeat(hits, count)
            found = at[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            item = self.item[found]
            places.append(np.stack([text[origin], item, origin - (found - self.starts[item])]))
        places = np.unique(np.concatenate(places, axis=1), axis=1)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for some in np.array_split(places, 1 + places.shape[1] // 20_000, axis=1):
            if not some.shape[1]:
                continue
            doc, item, first = some
            size = self.sizes[item]
            ends = np.cumsum(size)
            row = np.repeat(np.arange(len(item)), size)
            offset = np.arange(ends[-1]) - np.repeat(ends - size, size)
            at = first[row] + offset
            inside = (at >= bounds[doc][row]) & (at < bounds[doc + 1][row])
            same = np.zeros(len(row), np.int64)
            same[inside] = words[at[inside]] == self.words[(self.starts[item][row] + offset)[inside]]
            total = np.concatenate(([0], np.cumsum(same)))
            width = np.minimum(span, size)
            run = np.flatnonzero(offset <= (size - width)[row])
            equal = total[run + width[row[run]]] - total[run]
            most = np.maximum.reduceat(equal, np.searchsorted(row[run], np.arange(len(item))))
            for k in np.flatnonzero(most >= share * width):
                key, value = (int(doc[k]), int(item[k])), (int(most[k]), -int(max(first[k] - bounds[doc[k]], 0)), int(width[k]))
                best[key] = max(best.get(key, value), value)
        for (doc, item), (equal, first, width) in sorted(best.items()):
            yield doc, item, -first, equal, width


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[_Items]:
    """The benchmark in blocks of bounded size, one at a time."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{text}`").cast("binary").alias("body")).where("body is not null")
    for row in rows.toLocalIterator():
        count = len(row.body.split())
        if count < len(MASKS[0]):
            continue
        if ids and size + count > BLOCK_WORDS:
            yield _Items(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row.item)
        texts.append(bytes(row.body))
        size += count
    if ids:
        yield _Items(ids, texts)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, span: int = 30, share: float = 0.8,
                       doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that overlap.

    They overlap where, laid over each other, ``share`` of ``span`` successive words are equal
    (of all words, for a shorter item). Columns: doc_id, item_id, text_hash of the document's
    text, first_word (place in the document), n_equal and n_compared words.

    The benchmark is read in blocks of ``BLOCK_WORDS`` words, each compared with every
    document in one pass, so its size has no bound. Null and empty texts and items of fewer
    than five words overlap with nothing. Repeated rows give repeated results; null ids stay.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).where("text is not null")
    source = source.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("body"))
    id_type, item_type = source.schema["doc_id"].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, text_hash bigint, first_word int, n_equal int, n_compared int"
    result = spark.createDataFrame([], schema)
    for items in _blocks(benchmark, item_id, item_text):
        block = shared(spark, items)

        def compare(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(first + doc, block().ids[item], *rest) for first, data, bounds in text_blocks(batch.column("body"))
                         for doc, item, *rest in block().overlaps(*word_hashes(data, bounds), span, share)]
                rows, *columns = zip(*found) if found else [[]] * 5
                rows = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), pa.array(columns[0]).cast(_ARROW[item_type]), batch.column("text_hash").take(rows),
                     *(pa.array(c, pa.int32()) for c in columns[1:])], ["doc_id", "item_id", "text_hash", "first_word", "n_equal", "n_compared"])

        result = result.unionByName(source.mapInArrow(compare, schema))
    return result

