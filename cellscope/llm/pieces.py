"""Texts to SentencePiece ids and back.

SentencePiece writes each space as a mark, U+2581, and puts one before the text.
If no piece of the model holds a mark after another character, no piece reaches
from one marked word (its marks and the characters up to the next mark) into
the next.  So each distinct marked word is segmented once, its ids are kept in a
table, and a text's ids are those of its words by position.  Models for which
this doesn't hold segment whole texts.

The table belongs to a worker process and lasts over its tasks.  One table for
the whole corpus would have to be joined to every word of every text, which
shuffles more than the texts themselves.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

MARK = "▁"
#: Words in a table; when it is full, it starts anew.
KEPT_WORDS = 400_000
#: Characters of the texts that are segmented together, so that memory doesn't
#: grow with a batch; a longer text is handled alone.
SLICE_CHARS = 2_000_000

_MARKED_WORD = re.compile(" +[^ ]*")


def splits_at_marks(model: str) -> bool:
    """Whether marked words can be segmented one by one: the model changes
    nothing but spaces, and no piece holds a mark after another character."""
    from sentencepiece import sentencepiece_model_pb2
    with open(model, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules = proto.normalizer_spec
    return (not rules.precompiled_charsmap and rules.add_dummy_prefix and rules.escape_whitespaces
            and not rules.remove_extra_whitespaces and not proto.trainer_spec.treat_whitespace_as_suffix
            and not any(MARK in p.piece.lstrip(MARK) for p in proto.pieces))


class PieceTable(dict):
    """The ids (32 bits each) of distinct marked words, written with spaces."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor
        self.library = SentencePieceProcessor(model_file=model)
        self.by_word = splits_at_marks(model)
        self.mark_alone = np.array([self.library.piece_to_id(MARK)], np.int32).tobytes()

    def _segment(self, texts: list[str]) -> list[bytes]:
        return [array("i", ids).tobytes() for ids in self.library.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if not self.by_word:
            return self._segment(texts)
        marked = [_MARKED_WORD.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        if len(self) > KEPT_WORDS:
            self.clear()
        new = list(set().union(*marked).difference(self))
        # The library adds the first mark itself, but not to an empty text.
        self.update(zip(new, self._segment([word[1:] for word in new])))
        if " " in self:
            self[" "] = self.mark_alone
        return [b"".join(map(self.__getitem__, words)) for words in marked]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        return pa.array(self.library.decode([x or [] for x in ids.to_pylist()]), pa.string())


_tables: dict[str, PieceTable] = {}


def table_of(model: str) -> PieceTable:
    """The process's table for a model file."""
    if model not in _tables:
        _tables[model] = PieceTable(model)
    return _tables[model]


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``limit`` characters."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, k
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def encode_texts(docs: DataFrame, model: str, decoded: bool = False) -> DataFrame:
    """The piece ids of each row of ``docs`` (doc_id, text): doc_id, ids and, if
    ``decoded``, the text that :func:`decode_ids` would make of them.

    Ids are those of the library without begin and end marks.  Every row gives
    one row, also if its doc_id is null or repeated; a null or empty text has
    no ids.  Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = table_of(model)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for start, stop in slices(texts):
                ids = table.encode(texts[start:stop])
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                columns = {"doc_id": batch["doc_id"][start:stop], "ids": pa.ListArray.from_arrays(ends, flat)}
                if decoded:
                    columns["text"] = table.decode(columns["ids"])
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", text string" * decoded)


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, the text that the library makes of ``ids``, to each row of
    ``encoded`` (doc_id, ids); null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = table_of(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], table.decode(part["ids"])], ["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def default_model() -> str:
    """The piece model of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of the
    text decoded from them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = encode_texts(docs, default_model(), decoded=True)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
