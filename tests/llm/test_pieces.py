"""Piece ids against the library's own, on texts with odd spaces and characters."""

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from cellscope.llm import pieces

PARTS = ["a", "the", "é", " ", " ", "  ", "\n", "\t", "▁", "\0", "<s>", "</s>", "<0x0A>", "12", "中文", "\U0001F9EC", " ", "　", "'s", ".", "\r\n"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.default_model())


def test_ids_by_word_equal_those_of_whole_texts(library):
    r = random.Random(3)
    texts = ["".join(r.choice(PARTS) for _ in range(r.randint(0, 14))) for _ in range(5000)]
    table = pieces.PieceTable(pieces.default_model())
    assert table.by_word
    assert table.encode(texts) == [x.tobytes() for x in library.encode(texts, return_type="numpy")]
    table.by_word = False
    assert table.encode(texts[:9]) == [x.tobytes() for x in library.encode(texts[:9], return_type="numpy")]


def test_a_full_table_starts_anew(library, monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_WORDS", 3)
    table = pieces.PieceTable(pieces.default_model())
    for text in ("one two three four", "five one", "six", " "):
        assert table.encode([text])[0] == library.encode(text, return_type="numpy").tobytes()


def test_every_row_comes_back(spark, library, monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_CHARS", 50)
    # A text of over a megabyte, mostly one word without a space; repeated and nameless rows.
    rows = [(1, None, "x"), (2, "", "x"), (None, "no name", "x"), (3, "twice", None), (3, "twice", None), (4, "long " * 9 + "ab" * 600_000, "x"), (5, " a  b ", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    found = pieces.decode_ids(pieces.encode_texts(docs, pieces.default_model()), pieces.default_model()).collect()
    expected = [(k, library.encode(t or ""), library.decode(library.encode(t or "")) if t else "") for k, t, _ in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    at_once = pieces.encode_texts(docs, pieces.default_model(), decoded=True).collect()
    assert sorted(map(str, at_once)) == sorted(map(str, found))
    assert pieces.encode_texts(docs.limit(0), pieces.default_model()).count() == 0


def test_digests_of_stored_documents(spark, small_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = pieces.document_pieces(spark, small_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id])
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                  hashlib.sha256(library.decode(ids).encode()).hexdigest())
