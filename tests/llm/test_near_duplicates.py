import random
import re

import numpy as np
import pytest

from modelherd.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, cluster string, set_key int, `count` int"


def brute_force(rows, words, percent):
    """Smallest linked id of every row, comparing all pairs."""
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}
        sets.append(runs or ({tuple(found)} if found else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in set(group)}
    return sorted((rows[k][0], len(sets[k]), lowest[group[k]]) for k in range(len(rows)))


# The words and texts are made up for the tests.
def invented_rows(seed=3, families=30, copies=8, length=60):
    """Texts of invented words: families of copies with more and more words changed."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeü") for _ in range(draw.randint(1, 5)))
    rows = []
    for _ in range(families):
        base = [word() for _ in range(length)]
        for copy in range(copies):
            own = list(base)
            for _ in range(copy // 2):
                own[draw.randrange(length)] = word()
            rows.append((len(rows), (" " if copy % 2 else "\n").join(own)))
    odd = [None, "", "  \n", "One", "one", "one two", "One\ttwo", "x " * 50, "x " * 500, "é b c", "é b C d"]
    return rows + [(len(rows) + k, text) for k, text in enumerate(odd)]


def result(spark, rows, words, percent):
    docs = spark.createDataFrame([(i, t, "c", 1, 2) for i, t in rows], SCHEMA)
    found = nd.near_duplicates(docs, words, percent).collect()
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in found)


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_same_groups_as_comparing_all_pairs(spark, words, percent):
    rows = invented_rows()
    assert result(spark, rows, words, percent) == brute_force(rows, words, percent)


def test_large_nodes_and_clusters_give_the_same_groups(spark, monkeypatch):
    rows = invented_rows(seed=5, families=3, copies=60, length=80)
    monkeypatch.setattr(nd, "LEAF_SETS", 4)
    monkeypatch.setattr(nd, "CLUSTER_SHINGLES", 700)
    assert result(spark, rows, 3, 85) == brute_force(rows, 3, 85)


def test_texts_with_a_common_passage_form_no_cluster(spark, monkeypatch):
    draw = random.Random(8)  # invented words
    word = lambda: "".join(draw.choice("abcdeü") for _ in range(8))
    passage = " ".join(word() for _ in range(60))
    rows = [(i, passage + " " + " ".join(word() for _ in range(60))) for i in range(200)]
    tables, written = {}, nd.written
    monkeypatch.setattr(nd, "LEAF_SETS", 8)
    monkeypatch.setattr(nd, "written", lambda df, label: tables.setdefault(label, written(df, label)) if label == "cluster-members" else written(df, label))
    assert [(i, c) for i, _, c in result(spark, rows, 3, 85)] == [(i, i) for i in range(200)]
    assert tables["cluster-members"].count() == 0


def test_repeated_rows_and_ids_and_empty_tables(spark):
    text = "some words that come again and again in a row"
    docs = spark.createDataFrame([(7, text), (7, text), (7, "other"), (None, text), (3, text), (None, "alone")], "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.component_id)) for r in nd.near_duplicates(docs).collect())
    assert found == [("3", "3"), ("7", "3"), ("7", "3"), ("7", "7"), ("None", "3"), ("None", "None")]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_agree_in_the_share_of_common_shingles():
    draw = np.random.default_rng(4)
    shingles = draw.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    a, b = (nd._minima(x, nd._SKETCH_FACTORS).astype(np.uint8) for x in (high[:2700], high[300:]))
    assert a.shape == (nd.SKETCH,) and abs(np.mean(a == b) - 0.8) < 0.12
    assert (nd._minima(shingles, nd._BRANCH_FACTORS) == [(shingles * f).min() for f in nd._BRANCH_FACTORS[:, 0]]).all()
