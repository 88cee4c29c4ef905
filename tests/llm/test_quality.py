"""The quality model on made-up good and bad texts, judged on documents it did not learn from."""

import random

import numpy as np
from pyspark.sql import functions as F

from modelherd.llm.quality import MEASURES, fit_tables, measures, quality_scores
from modelherd.llm.words import binary_values


def test_unseen_texts_are_told_apart_and_odd_rows_get_a_score(spark):
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("aeioulnrst", k=draw.randrange(2, 9)))
    def text(good):
        words = [word() for _ in range(draw.randrange(5, 120))]
        kind = draw.randrange(3)
        bad = [" ".join(w + draw.choice(["$$$", "%%"]) for w in words), " ".join(words[:3] * 30), "!! ".join(words).upper()][kind]
        return " ".join(words).capitalize() + "." if good else bad
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    odd = [(None, "text", None), (1000, None, 1), (1001, "", 1), (1002, " \n", None), (1003, "x" * 300_000, None)] + [(1004, rows[1][1], 0)] * 3
    docs = spark.createDataFrame([(i, t, "a") for i, t, _ in rows + odd], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(1000, None), (None, 1)], "doc_id bigint, quality int")
    found = quality_scores(docs, labels, "doc_id % 4 = 0")
    scores = found.collect()
    assert len(scores) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scores)
    unseen = {r.doc_id: r.score for r in scores if r.held_out and r.doc_id is not None and r.doc_id < 900}
    assert len(unseen) == 225 and np.mean([(s > 0.5) == (i % 3 > 0) for i, s in unseen.items()]) > 0.95
    other = quality_scores(docs, labels.where("doc_id % 4 != 0"), "doc_id % 4 = 0")
    assert {(r.doc_id, r.score) for r in other.collect()} == {(r.doc_id, r.score) for r in scores}
    unlabelled = quality_scores(docs, labels.limit(0), "doc_id % 4 = 0")
    assert {r.score for r in unlabelled.collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels, "false").count() == 0


def test_measures_of_a_text():
    import pyarrow as pa

    found = measures(*binary_values(pa.array([b"", b"The the dog! dog", b"   ", "é|1".encode()])))
    named = [dict(zip(MEASURES, row)) for row in found.astype(float)]
    assert not found[0].any() and named[2]["log_words"] == 0
    assert named[1]["distinct_words"] == 0.75 and named[1]["top_word"] == 0.5 and named[1]["repeated_next"] == 0.25 and named[1]["upper"] == 1 / 16
    assert named[3]["bar"] == named[3]["digit"] == 0.25 and named[3]["other_bytes"] == 0.5


def test_a_pair_of_measures_can_matter_where_neither_does_alone():
    values = np.random.default_rng(3).random((4000, 3)).astype(np.float32)
    good = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = fit_tables(values[:3000], good[:3000])
    assert ((model.score(values[3000:]) > 0.5) == good[3000:]).mean() > 0.9
    assert {(i, j) for i, j, _ in model.pairs} == {(0, 1), (0, 2), (1, 2)}
