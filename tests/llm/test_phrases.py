"""Collocations against counting every phrase of made-up texts in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelherd.llm.bit_filter import key_filter
from modelherd.llm.phrases import _blocks, _chosen, collocations, frequent_phrases


def counted(rows):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    return counts, words


def strongest(rows, least, most):
    out, (counts, words) = [], counted(rows)
    for lang, all_counts in counts.items():
        often = {p: c for p, c in all_counts.items() if c >= least}
        inside = {p[i:j] for p, c in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and c >= often[p[i:j]]}
        scored = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                score, cut = min((1000 * a * words[lang] // (often[p[:k]] * often[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), often[p[:cut]], often[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["The", "the", "of", "naïve", "a\x00b", "日本", "x"] + [f"w{i}" for i in range(12)]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", " "]) for _ in range(draw.randrange(40)))
    rows = [(text(), draw.choice(["en", "en", "de", None, "und"])) for _ in range(150)]
    rows += [(" ".join(["again"] * 60), "en"), (None, "en"), ("", None), ("...  \n", "fr"), ("ends here", "en"), ("then starts", "en")] + [("one two three four five six", "de")] * 12
    return rows


@pytest.mark.parametrize("sample", [0.02, 0.6])
def test_every_strong_phrase_is_found_with_exact_counts(spark, rows, sample):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, phrase int, times string")
    found = collocations(docs, least=8, most=30, sample=sample)
    assert sorted(map(tuple, found.collect())) == strongest(rows, 8, 30)


def test_long_texts_are_counted_in_parts(spark, rows, monkeypatch):
    text = " ".join(r[0] or "" for r in rows) * 2
    docs = spark.range(1).select(F.lit(text).alias("text"), F.lit("en").alias("lang"))
    monkeypatch.setattr("modelherd.llm.phrases.BLOCK_BYTES", 500)
    found, totals = frequent_phrases(docs, least=10)
    counts, words = counted([(text, "en")])
    assert {tuple(r.phrase.split(" ")): r.times for r in found.collect()} == {p: c for p, c in counts["en"].items() if c >= 10}
    assert totals.first().n == words["en"]


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0


def test_a_full_filter_still_holds_every_key(spark):
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 3000)
    table = spark.createDataFrame([(int(k),) for k in keys], "key bigint")
    assert key_filter(table, 8).holds(keys.view(np.uint64)).all()
    wide = key_filter(table, 20)
    assert wide.holds(keys.view(np.uint64)).all() and wide.holds(np.arange(10**5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).mean() < 0.001


class Chosen:
    """A filter of exactly these keys that remembers how many it was asked about."""

    def __init__(self, keys):
        self.keys, self.asked = keys, 0

    def holds(self, keys):
        self.asked += len(keys)
        return np.isin(keys, self.keys)


def test_longer_phrases_are_looked_up_only_where_their_parts_passed():
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([b"a b c d. a b d a b\n"])], ["group_key", "body"])
    words, = _blocks(batch)
    spelled = lambda size, mask: words.spelled(np.flatnonzero(mask), size).to_pylist()
    pairs = Chosen(words.keys(2)[[0, 1]])  # "a b" and "b c"
    assert [(size, spelled(size, mask)) for size, _, mask in _chosen(words, 4, pairs, None, None, known=2)] == [(3, ["a b c"]), (4, [])]
    proposed = Chosen(words.keys(2)[[0, 1]])
    found = {size: spelled(size, mask) for size, _, mask in _chosen(words, 4, Chosen(words.keys(1)), proposed, None)}
    assert found == {2: ["a b", "b c", "c d", "a b", "b d", "d a", "a b"], 3: ["a b c"], 4: []}
    assert proposed.asked == 8
