"""Phrases that occur more often than their parts would by chance, counted exactly.

A sample of the texts proposes frequent phrases: first pairs of words, then longer phrases made
only of such pairs. One pass over all texts then counts these and
their border: every other phrase whose two parts of one word less were proposed. Most of the
border is rare, so this pass moves only a number for each phrase. A phrase of the border that
turns out frequent may have frequent extensions nobody counted. A last pass counts what was
frequent by its words, together with all phrases that could follow from such failures, which
closes the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelherd.llm.bit_filter import KeyFilter, key_filter
from modelherd.llm.scratch import written
from modelherd.llm.sharing import shared
from modelherd.llm.words import mix, text_blocks, word_hashes

BLOCK_BYTES = 1 << 20
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[list(PIECE_ENDS)] = ord("\n")
_ORDER = [mix(np.array([place + 1], np.uint64))[0] | np.uint64(1) for place in range(16)]


@dataclass
class _Words:
    """The words of a block: bytes, first and end byte, piece, row of the text, and key by language."""

    data: np.ndarray
    first: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    row: np.ndarray
    hashes: np.ndarray
    group: np.ndarray

    def keys(self, size: int) -> np.ndarray:
        """One key for every run of ``size`` words, whether or not it stays within a piece."""
        total = self.group[:max(0, len(self.hashes) - size + 1)].copy()
        for place in range(size):
            total += self.hashes[place:len(total) + place] * _ORDER[place]
        return mix(total)

    def within(self, size: int) -> np.ndarray:
        return self.piece[:len(self.piece) - size + 1] == self.piece[size - 1:]

    def spelled(self, at: np.ndarray, size: int) -> pa.Array:
        """The runs of ``size`` words from word ``at`` on, with one space between words."""
        word = (at[:, None] + np.arange(size)).ravel()
        length = self.end[word] - self.first[word] + 1
        begin = np.concatenate(([0], np.cumsum(length)))
        source = np.arange(begin[-1]) + np.repeat(self.first[word] - begin[:-1], length)
        text = self.data[source]
        text[begin[1:] - 1] = ord(" ")
        keep = np.ones(len(text), bool)
        keep[begin[size::size] - 1] = False
        bounds = (begin[::size] - np.arange(len(at) + 1)).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(text[keep])])


def _blocks(batch: pa.RecordBatch) -> Iterator[_Words]:
    """The words of whole texts, or of whole pieces of a very long one, a few megabytes at a time.

    Every body ends with a line break, so that no word or piece reaches into the next text.
    """
    groups = batch.column("group_key").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    for row, data, bounds in text_blocks(batch.column("body"), BLOCK_BYTES):
        data = _PLAIN[data]
        cuts = [0, len(data)]
        if len(data) > 2 * BLOCK_BYTES:
            ends = np.flatnonzero(data == ord("\n")) + 1
            cuts = np.unique(np.concatenate(([0], ends[np.searchsorted(ends, np.arange(BLOCK_BYTES, len(data), BLOCK_BYTES))], [len(data)])))
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = data[a:b]
            hashes, _ = word_hashes(part, np.array([0, len(part)]))
            if not len(hashes):
                continue
            solid = np.concatenate(([False], (part != 0x20) & (part != 0x09) & (part != 0x0A), [False]))
            edge = np.flatnonzero(solid[1:] != solid[:-1])
            text = row + np.searchsorted(bounds, edge[::2] + a, "right") - 1
            yield _Words(part, edge[::2], edge[1::2], np.cumsum(part == 0x0A)[edge[::2]], text, hashes, groups[text])


def _held(keys: np.ndarray, among: np.ndarray, held: KeyFilter) -> np.ndarray:
    """The mask ``among`` less the keys that the filter does not hold; it looks up no others."""
    at, found = np.flatnonzero(among), np.zeros(len(among), bool)
    found[at[held.holds(keys[at])]] = True
    return found


def _chosen(words: _Words, longest: int, frequent: KeyFilter, proposed: KeyFilter | None, often: KeyFilter | None, known: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, keys, mask) of the phrases to count, for each size above ``known``, the size of those in ``frequent``.

    Without ``proposed`` these are all phrases made only of frequent ones. With it, those whose parts
    of one word less are both proposed. With ``often``, those of them that it holds, and others
    that the pass before left out though each part is itself counted now.
    """
    counted = possible = _held(words.keys(known), words.within(known), frequent)
    for size in range(known + 1, longest + 1):
        if len(words.hashes) < size:
            return
        keys, within = words.keys(size), words.within(size)
        before = counted[:-1] & counted[1:] & within
        if often:
            possible = _held(keys, before, often) | possible[:-1] & possible[1:] & within & ~before
        yield size, keys, possible if often else before
        counted = _held(keys, before, proposed) if proposed else before


def _counts(texts: DataFrame, longest: int, frequent: KeyFilter | None = None, proposed: KeyFilter | None = None, often: KeyFilter | None = None,
            spelled: bool = True, known: int = 1) -> DataFrame:
    """Occurrences by language and phrase (of single words without ``frequent``), or by key when not ``spelled``.

    See :func:`_chosen` for the phrases that are counted.
    """
    filters = shared(texts.sparkSession, (frequent, proposed, often))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _blocks(batch):
                sizes = _chosen(words, longest, *filters(), known) if filters()[0] else [(1, words.keys(1), np.ones(len(words.hashes), bool))]
                for size, keys, mask in sizes:
                    at = np.flatnonzero(mask)
                    found, first, times = np.unique(keys[at], return_index=True, return_counts=True)
                    if not len(found):
                        continue
                    if not spelled:
                        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["key", "times"])
                        continue
                    at = at[first]
                    yield pa.RecordBatch.from_arrays([batch.column("group").take(pa.array(words.row[at])), words.spelled(at, size), pa.array(np.full(len(at), size, np.int32)), pa.array(times)],
                                                     ["group", "phrase", "size", "times"])

    names = ["group", "phrase", "size"] if spelled else ["key"]
    found = texts.mapInArrow(count, "group string, phrase string, size int, times bigint" if spelled else "key bigint, times bigint")
    return found.groupBy(*names).agg(F.sum("times").alias("times"))


def _word_keys(words: DataFrame) -> DataFrame:
    """The keys of single words (group, phrase)."""
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _blocks(batch):
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(1).view(np.int64))], ["key"])

    return _with_body(words.select("group", "phrase"), "phrase").mapInArrow(key, "key bigint")


def _with_body(rows: DataFrame, text: str) -> DataFrame:
    return rows.withColumn("group_key", F.xxhash64("group")).withColumn("body", F.concat(F.coalesce(F.col(text), F.lit("")), F.lit("\n")).cast("binary")).drop(text)


def frequent_phrases(docs: DataFrame, text: str = "text", group: str = "lang", least: int = 100, longest: int = 5, sample: float = 0.1,
                     filter_bits: int = 26) -> tuple[DataFrame, DataFrame]:
    """((group, phrase, size, times), (group, n)): all phrases of up to ``longest`` words that occur
    ``least`` times or more in their group, and the number of words of each group.

    A to Z are lower-cased; words end at spaces and tabs, and phrases at ``PIECE_ENDS`` too. Null
    texts are empty and a null group is ``und``. ``sample`` is the share of texts that proposes
    phrases and ``filter_bits`` the size of the filters sent to tasks: both change only the work.
    """
    texts = _with_body(docs.select(F.coalesce(F.col(f"`{group}`").cast("string"), F.lit("und")).alias("group"), F.col(f"`{text}`").alias("text")), "text")
    words = written(_counts(texts, 1), "word-counts")
    singles = words.where(F.col("times") >= least)
    frequent = key_filter(_word_keys(singles), filter_bits)
    some, enough = texts.sample(sample, seed=11), F.col("times") >= max(2, int(least * sample / 2))
    pairs = key_filter(_counts(some, 2, frequent, spelled=False).where(enough).select("key"), filter_bits)
    longer = key_filter(_counts(some, longest, pairs, spelled=False, known=2).where(enough).select("key"), filter_bits)
    proposed = KeyFilter(pairs.cells | longer.cells)
    often = key_filter(_counts(texts, longest, frequent, proposed, spelled=False).where(F.col("times") >= least).select("key"), filter_bits)
    found = written(_counts(texts, longest, frequent, proposed, often).where(F.col("times") >= least), "phrase-counts")
    return singles.unionByName(found), words.groupBy("group").agg(F.sum("times").alias("n"))


def collocations(docs: DataFrame, text: str = "text", group: str = "lang", least: int = 100, longest: int = 5, most: int = 2000, sample: float = 0.1) -> DataFrame:
    """(group, rank, phrase, a, l, r, n, score): each group's ``most`` strongest phrases of two words or more.

    With ``a`` occurrences of the phrase, ``l`` and ``r`` of its two parts and ``n`` words in the
    group, the score is floor(1000 * a * n / (l * r)) at the cut where that is lowest (the first
    such cut). A phrase that never occurs outside a longer one is left out. Higher ``a`` and then
    the phrase in byte order settle ties. See :func:`frequent_phrases` for texts and words.
    """
    found, totals = frequent_phrases(docs, text, group, least, longest, sample)
    found = written(found, "frequent-phrases")
    long = found.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    whole = (long.select("group", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"), "times")
             .groupBy("group", "phrase").agg(F.max("times").alias("longer")))
    kept = long.join(whole, ["group", "phrase"], "left").where("longer is null or longer < times")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "group", "phrase", F.col("times").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("head"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("tail"))
    side = lambda name, count: found.select("group", F.col("phrase").alias(name), F.col("times").alias(count))
    scored = cuts.join(side("head", "l"), ["group", "head"]).join(side("tail", "r"), ["group", "tail"]).join(totals, "group")
    exact = F.expr("(cast(a as decimal(18, 0)) * cast(n as decimal(16, 0)) * 1000) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    best = scored.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("group").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "group", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
