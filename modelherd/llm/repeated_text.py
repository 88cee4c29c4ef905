"""Removal of byte strings that occur more than once in a corpus.

A string of ``length`` bytes always contains the same anchor wherever it stands: the place
with the smallest hash of its next ``ANCHOR`` bytes. So a text is cut into stretches, each the
union of successive windows that share an anchor, and equal windows meet under the hash of
their anchor. Stretches that occur twice as a whole repeat in all their windows. The others of
one anchor are compared through sorted suffixes: a multikey quicksort orders what follows the
anchor to a shallow depth, and a blind trie orders the groups that still agree there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelherd.llm.groups import whole_groups
from modelherd.llm.scratch import written
from modelherd.llm.words import mix, text_blocks

ANCHOR = 64
SHALLOW = 48
GROUP_STRETCHES = 2_000
_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _anchor_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), dtype=np.uint64)))
    return mix((total[size:] - total[:-size]) * _powers(pow(_BASE, -1, 1 << 64), len(data) - size + 1))


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, place of the anchor and its hash for each stretch of one text."""
    anchor = min(ANCHOR, length // 2)
    hashes = _anchor_hashes(data, anchor)
    width = length - anchor + 1
    ordered = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)  # equal hashes: the first place
    padded = np.concatenate((ordered, np.full(-len(ordered) % width, np.iinfo(np.uint64).max))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - length + 1
    place = (np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return start, np.diff(start, append=windows), place[start], hashes[place[start]]


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for first, data, bounds in text_blocks(batch.column("body")):
                for k in np.flatnonzero(np.diff(bounds) >= length):
                    text = data[bounds[k]:bounds[k + 1]]
                    start, windows, place, key = stretches(text, length)
                    body = text.tobytes()
                    content = [hashlib.blake2b(body[a:a + n + length - 1], digest_size=8).digest() for a, n in zip(start.tolist(), windows.tolist())]
                    rows.append(np.full(len(start), first + k))
                    found.append((start, windows, place - start, key.view(np.int64), np.frombuffer(b"".join(content), np.int64)))
            if rows:
                start, windows, offset, key, content = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").take(pa.array(np.concatenate(rows))), pa.array(start, pa.int32()), pa.array(windows, pa.int32()),
                     pa.array(offset, pa.int32()), pa.array(key), pa.array(content)], ["text_key", "start", "windows", "offset", "anchor", "content"])
    return run


def _agreement(a: bytes, b: bytes, start: int = 0) -> int:
    """How many first bytes two strings share, of which ``start`` are known to."""
    size = min(len(a), len(b))
    if a[start:size] == b[start:size]:
        return size
    low, high = start, size
    while high - low > 1:
        half = (low + high) // 2
        if a[low:half] == b[low:half]:
            low = half
        else:
            high = half
    return low


def _blind_trie(texts: list[bytes], depth: int) -> list[int]:
    """Order of different strings that agree up to ``depth``, by a trie that looks only at branching bytes.

    A node is [depth, {byte: child}], a leaf the index of a string; -1 stands for a string's end.
    """
    byte = lambda i, at: texts[i][at] if at < len(texts[i]) else -1
    root: list | int = 0
    for new in range(1, len(texts)):
        at = root
        while isinstance(at, list):  # to a leaf that agrees as far as any does
            at = at[1].get(byte(new, at[0]), next(iter(at[1].values())))
        agreed = _agreement(texts[new], texts[at], depth)
        above, node = None, root
        while isinstance(node, list) and node[0] < agreed:
            above, node = node, node[1][byte(new, node[0])]
        if isinstance(node, list) and node[0] == agreed:
            node[1][byte(new, agreed)] = new
            continue
        branch = [agreed, {byte(at, agreed): node, byte(new, agreed): new}]
        if above is None:
            root = branch
        else:
            above[1][byte(new, above[0])] = branch
    out, queue = [], [root]
    while queue:
        node = queue.pop()
        if isinstance(node, list):
            queue += [node[1][key] for key in sorted(node[1], reverse=True)]
        else:
            out.append(node)
    return out


def sorted_suffixes(texts: list[bytes], shallow: int = SHALLOW) -> list[int]:
    """Order of the strings: multikey quicksort to ``shallow`` bytes, blind tries beyond."""
    equal: dict[bytes, list[int]] = {}
    for i, text in enumerate(texts):
        equal.setdefault(text, []).append(i)
    out: list[bytes] = []
    queue = [(list(equal), 0)]
    while queue:
        members, depth = queue.pop()
        if len(members) < 2:
            out += members
        elif depth >= shallow:
            out += [members[i] for i in _blind_trie(members, depth)]
        else:
            middle = members[len(members) // 2][depth:depth + 8]  # eight bytes serve as one character
            less, same, more = [], [], []
            for text in members:
                own = text[depth:depth + 8]
                (less if own < middle else more if own > middle else same).append(text)
            queue += [(more, depth), (same, depth + 8), (less, depth)]
    return [i for text in out for i in equal[text]]


def repeated_windows(texts: list[bytes], offsets: list[int], length: int) -> list[tuple[int, int] | None]:
    """First and last window of each stretch that also occurs in another one of the same anchor.

    Two stretches share a window where what they share after the anchor's start and before it
    makes up ``length`` bytes. In the order of what follows, those that share at least r bytes
    are neighbours; within such a run, the order of what precedes shows the longest match.
    """
    after = [text[offset:] for text, offset in zip(texts, offsets)]
    before = [text[:offset][::-1] for text, offset in zip(texts, offsets)]
    order = sorted_suffixes(after)
    place = np.empty(len(texts), np.int64)
    place[sorted_suffixes(before)] = np.arange(len(texts))
    shared = [_agreement(after[a], after[b]) for a, b in zip(order, order[1:])]
    first: list = [None] * len(texts)
    last: list = [None] * len(texts)
    queue = [(0, len(texts))]
    while queue:
        low, high = queue.pop()
        if high - low < 2:
            continue
        right = min(shared[low:high - 1])
        members = sorted(order[low:high], key=place.__getitem__)
        for a, b in zip(members, members[1:]):
            left = _agreement(before[a], before[b])
            if left + right >= length:
                for i in (a, b):
                    first[i] = min(offsets[i] - left, offsets[i] if first[i] is None else first[i])
                    last[i] = max(offsets[i] + right - length, -1 if last[i] is None else last[i])
        cuts = [k + 1 for k in range(low, high - 1) if shared[k] == right]
        queue += zip([low, *cuts], [*cuts, high])
    return [None if a is None else (a, b) for a, b in zip(first, last)]


def _compare(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["anchor"]):
            frame = frame.drop_duplicates(["anchor", "content"], ignore_index=True)
            anchor = frame["anchor"].to_numpy()
            bounds = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1], [True])))
            texts, offsets = frame["body"].tolist(), frame["offset"].tolist()
            found = [x for a, b in zip(bounds, bounds[1:]) for x in repeated_windows(texts[a:b], offsets[a:b], length)]
            keep = np.array([x is not None for x in found], bool)
            first, last = zip(*(x for x in found if x)) if keep.any() else ((), ())
            yield frame.loc[keep, ["anchor", "content"]].assign(first=np.array(first, np.int32), last=np.array(last, np.int32))
    return run


def _pieces_of_texts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "content", "offset", "members"]
        for batch in batches:
            rows, bodies = [], []
            for body, wanted in zip(batch.column("body"), batch.column("wanted").to_pylist()):
                body = body.as_py()
                rows += wanted
                bodies += [body[x["start"]:x["start"] + x["windows"] + length - 1] for x in wanted]
            for k in range(0, len(rows), 20_000):
                some = rows[k:k + 20_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[name] for x in some], kind) for name, kind in zip(names, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))]
                    + [pa.array(bodies[k:k + 20_000], pa.binary())], [*names, "body"])
    return run


def _single_windows(length: int):
    """Every window of each stretch by its digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, body in enumerate(batch.column("body")):
                body = body.as_py()
                count = len(body) - length + 1
                found = [hashlib.blake2b(body[i:i + length], digest_size=16).digest() for i in range(count)]
                row = pa.array(np.full(count, k))
                yield pa.RecordBatch.from_arrays([batch.column("anchor").take(row), batch.column("content").take(row), pa.array(np.arange(count, dtype=np.int32)),
                                                  pa.array(found, pa.binary())], ["anchor", "content", "at", "window"])
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans, kept = [], []
        for body, ranges in zip(batch.column("body"), batch.column("ranges").to_pylist()):
            body, joined = body.as_py(), []
            for x in sorted(ranges or [], key=lambda x: x["start"]):
                if joined and x["start"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], x["end"])
                else:
                    joined.append(dict(x))
            edges = [0, *(at for x in joined for at in (x["start"], x["end"])), len(body)]
            spans.append(joined)
            kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(x) for x in batch.column("body").to_pylist()], pa.int64()),
                                          pa.array(spans, spans_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_text(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each text without the bytes of strings that occur again.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in the
    corpus, be it in the same text or overlapping. Texts are UTF-8 bytes; matches never cross
    texts and are judged on the input. ``spans`` are the removed ranges of bytes and ``kept``
    the rest, which may cut a character. Null texts count as empty; texts shorter than
    ``length`` stay whole. Repeated rows are copies like any other; null ids stay.

    Anchors with more than ``GROUP_STRETCHES`` different stretches are settled by counting the
    digests of their windows instead, which needs no group in one task.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("body"))
    source = source.withColumn("text_key", F.unhex(F.md5("body")))
    id_type = source.schema["doc_id"].dataType.simpleString()
    pieces = written(source.where(F.length("body") >= length).select("text_key", "body").mapInArrow(
        _cut(length), "text_key binary, start int, windows int, offset int, anchor bigint, content bigint"), "stretches")
    anchors = written(pieces.groupBy("anchor").agg(F.count("*").alias("holders"), (F.min("content") == F.max("content")).alias("alike"))
                      .where("holders > 1").drop("holders"), "anchors")
    shared = written(pieces.join(anchors, "anchor"), "shared-stretches")
    different = shared.where("not alike").groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "windows", "offset")).alias("sample"))
    different = written(different, "different-stretches")
    sizes = different.groupBy("anchor").agg(F.count("*").alias("members"))
    wanted = different.join(sizes, "anchor").groupBy(F.col("sample.text_key").alias("text_key")).agg(
        F.collect_list(F.struct("anchor", "content", "members", "sample.start", "sample.windows", "sample.offset")).alias("wanted"))
    owners = source.select("text_key", "doc_id").groupBy("text_key").agg(F.min("doc_id").alias("owner"))
    wanted = wanted.join(owners, "text_key")
    bodies = source.join(wanted, (source.text_key == wanted.text_key) & source.doc_id.eqNullSafe(wanted.owner)).select("body", "wanted")
    bodies = written(bodies.mapInArrow(_pieces_of_texts(length), "anchor bigint, content bigint, offset int, members bigint, body binary"), "stretch-texts")
    compared = (bodies.where(F.col("members") <= GROUP_STRETCHES).drop("members").repartition("anchor").sortWithinPartitions("anchor")
                .mapInPandas(_compare(length), "anchor bigint, content bigint, first int, last int"))
    windows = (bodies.where(F.col("members") > GROUP_STRETCHES).dropDuplicates(["anchor", "content"])
               .mapInArrow(_single_windows(length), "anchor bigint, content bigint, at int, window binary"))
    again = windows.groupBy("window").count().where("count > 1")
    counted = windows.join(again, "window").groupBy("anchor", "content").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    found = compared.unionByName(counted).unionByName(different.where("copies > 1").select(
        "anchor", "content", F.lit(0).alias("first"), (F.col("sample.windows") - 1).alias("last")))
    found = written(found.groupBy("anchor", "content").agg(F.min("first").alias("first"), F.max("last").alias("last")), "repeated-windows")
    end = F.lit(length)
    ranges = shared.where("alike").select("text_key", "start", (F.col("start") + F.col("windows") - 1 + end).alias("end")).unionByName(
        shared.where("not alike").join(found, ["anchor", "content"]).select(
            "text_key", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + end).alias("end")))
    ranges = ranges.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    return source.join(ranges, "text_key", "left").select("doc_id", "body", "ranges").mapInArrow(
        _remove, f"doc_id {id_type}, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary")
