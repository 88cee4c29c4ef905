"""Encoding texts into SentencePiece ids and back, by matching the vocabulary to a suffix array.

The distinct words of a batch are written after each other and their suffixes sorted as deep
as the longest piece. A binary search finds the range of suffixes that start with a piece,
which gives every place where it occurs: an edge from its first to its last character. The
edges are relaxed in order of position, in all words at once. In a byte-pair model exactly one edge into each place
goes on from the best way to its start, the one that merging by rank would leave there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


BLOCK_CHARACTERS = 100_000
_SPACE = "▁"


SLICE_SIZE = 500_000
MOST_WORDS = 400_000
MOST_PAIRS = 500_000


class _Words(dict):
    """Encoded words, numbered in the order in which they are first asked for; ``new`` ones have no ids yet."""

    def __init__(self):
        self.new: list[str] = []
        self.lengths, self.first, self.flat = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place


class PieceSpeaker:
    """The text of every id of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.processor = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.spoken = []
        for i in range(model.vocab_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                self.spoken.append(bytes([int(name[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.spoken.append(" ⁇ ".encode() if model.is_unknown(i) else b"")
            else:
                self.spoken.append(name.replace(_SPACE, " ").encode())

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        speak = self.spoken
        texts = (b"".join([speak[i] for i in ids[a:b].tolist()]) for a, b in zip(bounds[:-1], bounds[1:]))
        return [text.removeprefix(b" ").decode("utf-8", "replace") for text in texts]


class PieceModel(PieceSpeaker):
    """The vocabulary of such a model, with what encoding needs."""

    def __init__(self, content: bytes):
        super().__init__(content)
        model = self.processor
        self.bytes_at = np.full(256, model.unk_id())
        self.names = {}
        for i in range(model.vocab_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_at[int(name[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.names[name] = i
        self.rank = {name: -model.get_score(i) for name, i in self.names.items()}
        stops = "".join(x for x in "\n\t" if not any(x in name for name in self.names))  # characters that no piece holds
        self.words = re.compile(f"{_SPACE}*[^{_SPACE}{stops}]+|{_SPACE}+" + (f"|[{stops}]" if stops else ""))
        if any(_SPACE in name.lstrip(_SPACE) for name in self.names):  # then pieces reach over words
            self.words = re.compile("(?s).+")
        self.sides: dict[int, tuple | None] = {}
        self._forget_pairs()
        self.known = _Words()
        letters = sorted(set("".join(self.names)))
        self.letters = np.array([ord(x) for x in letters], np.uint32)
        known = sorted(self.names)
        self.longest = max(map(len, known))
        self.ids = np.array([self.names[name] for name in known])
        self.sizes = np.array([len(name) for name in known])
        place = {x: k + 1 for k, x in enumerate(letters)}
        table = np.zeros((len(known), self.longest), ">u2")
        for row, name in zip(table, known):
            row[:len(name)] = [place[x] for x in name]
        self.low = self._keys(table)
        self.high = self._keys(np.where(np.arange(self.longest) < self.sizes[:, None], table, 0xFFFF).astype(">u2"))

    def _forget_pairs(self) -> None:
        self.pairs, self.follows = np.array([np.iinfo(np.int64).max]), np.zeros(1, bool)

    def _keys(self, table: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(table).view(f"S{2 * self.longest}").ravel()

    def _sides(self, name: str) -> tuple | None:
        """How the first and the last symbol of a piece grow while it is merged: lists of
        (symbol, rank of the merge that made it). None for a piece that merging never makes."""
        parts = list(name)
        left, right = [(parts[0], -1.0)], [(parts[-1], -1.0)]
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                return None
            k = ranks.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            if k == 0:
                left.append((parts[0], best))
            if k == len(parts) - 1:
                right.append((parts[-1], best))
        return left, right

    def _follows(self, previous: int, piece: int) -> bool:
        """Whether merging can leave ``piece`` right after the piece ``previous``, or after none (0)."""
        for i in (previous, piece):
            if i not in self.sides:
                self.sides[i] = self._sides(self.processor.id_to_piece(i)) if i else None
        own, before = self.sides[piece], self.sides[previous]
        return own is not None and (not previous or self._stay_apart(before, own))

    def _stay_apart(self, first: tuple, second: tuple) -> bool:
        """Whether merging leaves the border between two neighbouring pieces."""
        a, b, i, j = first[1], second[0], 0, 0
        while True:
            next_a = a[i + 1][1] if i + 1 < len(a) else np.inf
            next_b = b[j + 1][1] if j + 1 < len(b) else np.inf
            across = self.rank.get(a[i][0] + b[j][0], np.inf)
            if across < next_a and across <= next_b:
                return False
            if next_a == next_b == np.inf:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece in the text, by end and then from the longest."""
        at = np.searchsorted(self.letters, text).clip(max=len(self.letters) - 1)
        codes = np.where(self.letters[at] == text, at + 1, 0)
        rank, depth = codes.astype(np.uint64), 1
        bits = np.uint64(int(len(codes)).bit_length())
        place = np.arange(len(codes), dtype=np.uint64)
        while depth < self.longest:
            after = np.concatenate((rank[depth:] + np.uint64(1), np.zeros(depth, np.uint64)))[:len(rank)]
            lines = np.sort((rank * (rank.max() + np.uint64(2)) + after) << bits | place)  # the key above the place: one sort gives both
            order = (lines & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            lines >>= bits
            rank[order] = np.cumsum(np.concatenate(([False], lines[1:] != lines[:-1])), dtype=np.uint64)
            depth *= 2
        padded = np.concatenate((codes, np.zeros(self.longest, codes.dtype))).astype(">u2")
        suffixes = self._keys(np.lib.stride_tricks.sliding_window_view(padded, self.longest)[order])
        low, high = np.searchsorted(suffixes, self.low), np.searchsorted(suffixes, self.high, "right")
        count = high - low
        start = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        size, piece = np.repeat(self.sizes, count), np.repeat(self.ids, count)
        size_bits, id_bits = self.longest.bit_length(), len(self.spoken).bit_length()
        lines = np.sort((((start + size) << size_bits | self.longest - size) << id_bits) | piece)
        piece = lines & ((1 << id_bits) - 1)
        lines >>= id_bits
        end = lines >> size_bits
        return end - self.longest + (lines & ((1 << size_bits) - 1)), end, piece

    def _apart(self, previous: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """:meth:`_follows` of many pairs, which are remembered in order."""
        pair = previous << 32 | piece
        at = np.searchsorted(self.pairs, pair)
        new = np.unique(pair[self.pairs[at] != pair])
        if len(new):
            found = [self._follows(x >> 32, x & 0xFFFFFFFF) for x in new.tolist()]
            place = np.searchsorted(self.pairs, new)
            self.pairs, self.follows = np.insert(self.pairs, place, new), np.insert(self.follows, place, found)
            at += np.searchsorted(new, pair)
        return self.follows[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word and the ids of all, as the texts they stand in have them.

        All words advance together, by one character a step.
        """
        text = np.frombuffer("\0".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(sizes + 1) - sizes - 1
        start, end, piece = self._edges(text)
        depth = end - np.repeat(begin, sizes + 1)[end]
        order = np.argsort(depth.astype(np.min_scalar_type(int(sizes.max()))), kind="stable")
        start, end, piece, cuts = start[order], end[order], piece[order], np.flatnonzero(np.diff(depth[order])) + 1
        last = np.zeros(len(text) + 1, np.int64)  # the piece that ends here on the best way; 0 where a word starts or an unknown character ends
        before = np.arange(-1, len(text))
        for a, b in zip([0, *cuts], [*cuts, len(order)]):
            fits = a + np.flatnonzero(self._apart(last[start[a:b]], piece[a:b]))
            fits = fits[np.diff(end[fits], prepend=-1) != 0]  # the longest into each place
            last[end[fits]], before[end[fits]] = piece[fits], start[fits]
        counts = np.zeros(len(text) + 1, np.int64)
        at, first = begin + sizes, begin
        while len(at):
            counts[at] = 1
            at = before[at]
            at, first = at[at > first], first[at > first]
        unknown = np.flatnonzero((counts > 0) & (last == 0))
        spelled = [self.bytes_at[list(chr(x).encode("utf-8", "surrogatepass"))] for x in text[unknown - 1].tolist()]
        counts[unknown] = [len(x) for x in spelled]
        ids = np.repeat(last, counts)
        if spelled:
            ids[ids == 0] = np.concatenate(spelled)
        total = np.cumsum(counts)
        return (total[begin + sizes] - total[begin]).astype(np.int32), ids.astype(np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after each other, and the bounds of each text's."""
        if len(self.known) > MOST_WORDS:
            self.known = _Words()
        if len(self.pairs) > MOST_PAIRS:
            self._forget_pairs()
        known, codes, counts = self.known, [], []
        for text in texts:
            found = self.words.findall(self.processor.normalize(text))
            codes.append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
            counts.append(len(found))
        lengths, flat = [known.lengths], [known.flat]

        def put(words: list[str]) -> None:
            for found, part in zip((lengths, flat), self.encode_words(words)):
                found.append(part)

        some, size = [], 0
        for word in known.new:
            some.append(word)
            size += len(word)
            if size > BLOCK_CHARACTERS:
                put(some)
                some, size = [], 0
        if some:
            put(some)
        known.new = []
        known.lengths, known.flat = np.concatenate(lengths), np.concatenate(flat)
        known.first = np.cumsum(known.lengths, dtype=np.int64) - known.lengths
        flat = known.flat
        code = np.concatenate(codes) if codes else np.zeros(0, np.int32)
        each = known.lengths[code].astype(np.int64)
        ends = np.cumsum(each)
        first = known.first[code]
        ids = flat[np.repeat((first - ends + each).astype(np.int32), each) + np.arange(each.sum(), dtype=np.int32)] if len(flat) else flat
        return ids, np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]


def encode_pieces(docs: DataFrame, model: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the new column ``ids``: the ids the SentencePiece library gives for the text.

    ``model`` is the path of a byte-pair ``.model`` file that the driver can read. No begin or
    end ids are added. A null or empty text has no ids. All rows and columns stay.
    """
    return _with_column(docs, model, text, ids, "array<int>", PieceModel, _encode_column)


def decode_pieces(docs: DataFrame, model: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the new column ``text`` spelled by the ids. Null or no ids give an empty text."""
    return _with_column(docs, model, ids, text, "string", PieceSpeaker, _decode_column)


def _bounds(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]


def _slices(batch: pa.RecordBatch, name: str) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``SLICE_SIZE`` bytes or ids in one column."""
    if len(batch):
        ends = _bounds(batch.column(name))[1:].astype(np.int64)
        cuts = np.flatnonzero(np.diff((ends - ends[0]) // SLICE_SIZE)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(a, b - a)


def _encode_column(model: PieceModel, column: pa.Array) -> pa.Array:
    ids, bounds = model.encode(column.fill_null("").to_pylist())
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))


def _decode_column(model: PieceSpeaker, column: pa.Array) -> pa.Array:
    return pa.array(model.decode(column.values.to_numpy(zero_copy_only=False), _bounds(column)), pa.string())


def _with_column(docs: DataFrame, model: str, given: str, name: str, kind: str, load, change) -> DataFrame:
    """``docs`` with the column ``name`` made from the column ``given``.

    Rows go on in small slices, as both sides of the exchange with Spark hold copies of each.
    """
    if name in docs.columns:
        raise ValueError(f"there is a column {name} already")
    with open(model, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = None
        for batch in batches:
            for some in _slices(batch, given):
                pieces = pieces or load(sent.value)
                yield pa.RecordBatch.from_arrays([*some.columns, change(pieces, some.column(given))], [*some.schema.names, name])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{fields}, `{name}` {kind}")
