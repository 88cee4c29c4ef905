import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from modelherd.llm import pieces
from modelherd.llm.pieces import PieceModel, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "  two  spaces ", "a\n\n\tb\r\nc", "日本語の文 🎉", "\x00\x01", "x" * 3000, "the" * 200, "12345 " * 100, "=-=-" * 50, "▁ under", "Ünï cödé, e.g. this."]


def test_same_ids_as_the_library_and_back(spark):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = table.unionByName(spark.createDataFrame([(-i, t) for i, t in enumerate(ODD)], "doc_id long, text string"))
    rows = decode_pieces(encode_pieces(docs, MODEL), MODEL).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert len(rows) == docs.count()
    for row in rows:
        assert row.piece_ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.piece_ids)
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_a_taken_column_name_is_refused(spark):
    docs = spark.createDataFrame([("a", 1)], "text string, piece_ids int")
    with pytest.raises(ValueError):
        encode_pieces(docs, MODEL)
    assert encode_pieces(docs.limit(0), MODEL, ids="other").count() == 0


def test_all_words_advance_together(monkeypatch):
    draw = random.Random(3)
    words = ["▁" + "".join(draw.choices("abcdeinorst日🎉", k=draw.randint(1, 12))) for _ in range(2000)]  # made up for the test
    with open(MODEL, "rb") as file:
        model = PieceModel(file.read())
    steps, apart = [], model._apart
    monkeypatch.setattr(model, "_apart", lambda *pair: steps.append(1) or apart(*pair))
    lengths, ids = model.encode_words(words)
    assert len(steps) <= 13
    expected = [model.processor.encode(word[1:]) for word in words]
    assert lengths.tolist() == [len(x) for x in expected]
    assert ids.tolist() == sum(expected, [])


def test_a_large_batch_goes_on_in_small_slices(monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_SIZE", 100)
    texts = [None, "", "a" * 30, "b" * 250, None, *["some words"] * 50]
    for column in (pa.array(texts), pa.array([None if x is None else [7] * len(x) for x in texts], pa.list_(pa.int32()))):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), column], ["id", "given"])
        found = list(pieces._slices(batch.slice(1), "given"))
        assert [x for some in found for x in some.column("id").to_pylist()] == list(range(1, len(texts)))
        assert all(some.num_rows == 1 or sum(len(x or "") for x in some.column("given").to_pylist()[1:]) <= 100 for some in found)


def test_null_ids_and_texts_in_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "the end", [5]), (3, "", [])], "id int, body string, ids array<int>")
    rows = decode_pieces(encode_pieces(docs, MODEL, "body", "new ids"), MODEL, "ids").orderBy("id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert [tuple(row) for row in rows] == [(1, None, None, [], ""), (2, "the end", [5], library.encode("the end"), library.decode([5])), (3, "", [], [], "")]
