import random

import pytest

from modelherd.llm import repeated_text as rt


def brute_force(texts, length):
    """Kept bytes and number of removed runs of each text, from all windows of all texts."""
    bodies = [(t or "").encode() for t in texts]
    seen = {}
    for body in bodies:
        for i in range(len(body) - length + 1):
            seen[body[i:i + length]] = seen.get(body[i:i + length], 0) + 1
    out = []
    for body in bodies:
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if seen[body[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        out.append((bytes(b for b, x in zip(body, gone) if not x), runs))
    return out


# The texts are made up for the tests: random letters with passages and near copies spread over them.
def invented_texts(seed, count=60):
    draw = random.Random(seed)
    letters = lambda n: "".join(draw.choice("abcdefghé ") for _ in range(n))
    passages = [letters(n) for n in (39, 40, 41, 60, 150, 400)]
    texts = []
    for _ in range(count):
        text = letters(draw.randint(0, 120))
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(passages)
            cut = draw.randint(0, len(passage) // 2)
            text += passage[cut:] + letters(draw.randint(0, 60))
        texts.append(text)
    for text in texts[:8]:
        at = draw.randint(0, len(text))
        texts += [text, text[:at] + "X" + text[at + 1:]]
    return texts + [None, "", "short", "a" * 39, "b" * 40, "c" * 41, "ab" * 100, "z" * 500, "long " * 3000]


@pytest.mark.parametrize("group", [2_000, 3])
def test_removes_what_comparing_all_windows_removes(spark, monkeypatch, group):
    monkeypatch.setattr(rt, "GROUP_STRETCHES", group)
    texts = invented_texts(seed=group)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    found = {r.doc_id: (bytes(r.kept), len(r.spans)) for r in rt.remove_repeated_text(docs, length=40).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts, 40)


def test_suffix_order():
    draw = random.Random(1)
    texts = [bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 30))) for _ in range(300)]
    texts += [b"a" * 100 + text for text in texts] + [b""]
    for shallow in (0, 8, 48):
        assert [texts[i] for i in rt.sorted_suffixes(texts, shallow)] == sorted(texts)


def test_repeated_ids_and_empty_tables(spark):
    text = "the same passage " * 5
    docs = spark.createDataFrame([(1, text + "x"), (1, "y" + text), (None, "alone")], "doc_id long, text string")
    kept = sorted(bytes(r.kept) for r in rt.remove_repeated_text(docs, length=40).collect())
    assert kept == [b"alone", b"x", b"y"]
    assert rt.remove_repeated_text(docs.limit(0), length=40).count() == 0
