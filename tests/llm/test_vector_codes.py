"""Vector codes against the same refinement written with plain loops; all vectors are made up."""

import math
import random

import numpy as np
import pytest

from modelherd.llm.vector_codes import codebook_digest, encode_vectors, with_label_error


def by_hand(rows, parts, entries, rounds):
    kept = {i: [int(np.floor(x * 4096)) for x in v] for i, v in rows}
    width = len(next(iter(kept.values()))) // parts
    split = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = [[split(kept[i])[p] for i in sorted(kept)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in kept.values():
                members.setdefault(nearest(split(v)[p], book), []).append(split(v)[p])
            for e, found in members.items():
                book[e] = [sum(column) // len(found) for column in zip(*found)]
    codes = {i: [nearest(part, book) for part, book in zip(split(v), books)] for i, v in kept.items()}
    return {i: ("".join(f"{c:02x}" for c in codes[i]), sum(distance(part, books[p][codes[i][p]]) for p, part in enumerate(split(v)))) for i, v in kept.items()}, books


@pytest.mark.parametrize("rows", [5, 300])
def test_codes_and_errors_equal_plain_refinement(spark, rows):
    draw = random.Random(rows)
    vectors = [(i * 7 % 1000, [draw.choice([draw.gauss(0, 1), 0.25, -0.5]) for _ in range(12)]) for i in range(rows)]
    labels = [draw.choice([1, 2, None]) for _ in vectors]
    odd = [(5000, None, 1, "x"), (5001, [None] + [0.0] * 11, 1, "x"), (5002, [float("nan")] * 12, None, "x"), (5003, [float("-inf")] * 12, 2, "x")]
    table = spark.createDataFrame([(i, v, l, "x") for (i, v), l in zip(vectors, labels)] + odd, "vec_id bigint, vector array<double>, label int, code string").repartition(3)
    coded, codebooks = encode_vectors(table, "vector", parts=4, entries=8, rounds=3)
    expected, books = by_hand(vectors, 4, 8, 3)
    assert codebooks.tolist() == books
    found = with_label_error(coded).collect()
    assert {r.id: (r.code, r.error) for r in found} == expected and len(found) == rows
    for label in {r.label for r in found}:
        same = [r for r in found if r.label == label]
        assert {r.label_error for r in same} == {sum(r.error for r in same)}


def test_odd_tables(spark):
    schema = "vec_id bigint, vector array<float>, label string"
    coded, codebooks = encode_vectors(spark.createDataFrame([], schema), "vector")
    assert with_label_error(coded).count() == 0 and codebooks.size == 0 and codebook_digest(codebooks)[:4] == "e3b0"
    same = spark.createDataFrame([(1, [1e30] * 8, None)] * 3 + [(None, [0.0] * 8, "a")], schema)
    most = math.isqrt((2**63 - 1) // 8) // 2
    mean = 3 * most // 4
    assert sorted(r.error for r in encode_vectors(same, "vector")[0].collect()) == [8 * (most - mean) ** 2] * 3 + [8 * mean ** 2]
    with pytest.raises(ValueError):
        encode_vectors(spark.createDataFrame([(1, [0.0] * 7, None)], schema), "vector")
