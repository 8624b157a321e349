"""Token ids in fixed-width files.

Each id takes the fewest bits that the vocabulary needs.  A file holds blocks
of 4,096 ids, so each block fills whole bytes; a reader finds any id by its
block's offset and unpacks a block in a few numpy operations.

Layout, little-endian: the blocks; then the offset of each block, the id of
each document and each document's first token (64 bits each); then five 64-bit
numbers: bits per id, tokens, blocks, documents, and the mark ``MARK``.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, functions as F

from cellscope.llm.tokens import default_vocabulary, encode_column
from cellscope.session import scratch_path

BLOCK_IDS = 4096
MARK = 0x31534449544942  # "BITIDS1"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Lowest bit first; the number of ids must be a multiple of 8."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    wide = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(wide[:, :bits].reshape(-1), bitorder="little").tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}").astype("<u4")
    flat = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little").reshape(-1, bits)
    wide = np.zeros((len(flat), 32), np.uint8)
    wide[:, :bits] = flat
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(-1)


def write_file(out, documents: Iterable[tuple[int, np.ndarray]], bits: int) -> tuple[int, int]:
    """Write documents, in the order given; returns how many there are and
    how many tokens they have."""
    names, starts, offsets = [], [], []
    waiting, held, total, written = [], 0, 0, 0

    def flush(ids: np.ndarray) -> None:
        nonlocal written
        for k in range(0, len(ids), BLOCK_IDS):
            block = np.zeros(BLOCK_IDS, np.uint32)
            block[:len(ids) - k] = ids[k:k + BLOCK_IDS]
            data = pack(block, bits)
            offsets.append(written)
            out.write(data)
            written += len(data)

    for name, ids in documents:
        names.append(name)
        starts.append(total)
        total += len(ids)
        waiting.append(ids)
        held += len(ids)
        if held >= 16 * BLOCK_IDS:
            ids = np.concatenate(waiting)
            whole = held - held % BLOCK_IDS
            flush(ids[:whole])
            waiting, held = [ids[whole:]], held - whole
    if held:
        flush(np.concatenate(waiting))
    for numbers in (offsets, names, starts, [bits, total, len(offsets), len(names), MARK]):
        out.write(np.array(numbers, "<i8").tobytes())
    return len(names), total


class TokenFile:
    """Random access to a file that :func:`write_file` wrote."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        self.bits, self.tokens, blocks, documents, mark = self._numbers(size - 40, 5).tolist()
        if mark != MARK:
            raise ValueError("not a token file")
        table = self._numbers(size - 40 - 8 * (blocks + 2 * documents), blocks + 2 * documents)
        self.offsets, self.names, self.starts = np.split(table, [blocks, blocks + documents])

    def _numbers(self, at: int, n: int) -> np.ndarray:
        return np.frombuffer(self.source.read_at(8 * n, at), "<i8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop`` of the file."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
        length = BLOCK_IDS // 8 * self.bits
        data = self.source.read_at(int(self.offsets[last] - self.offsets[first]) + length, int(self.offsets[first]))
        return unpack(data, self.bits)[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """Every document with its tokens, reading some blocks at a time."""
        ends = np.append(self.starts[1:], self.tokens)
        k = 0
        while k < len(self.names):
            upto = max(k + 1, int(np.searchsorted(ends, self.starts[k] + 64 * BLOCK_IDS, "right")))
            ids = self.ids(int(self.starts[k]), int(ends[upto - 1]))
            for name, a, b in zip(self.names[k:upto].tolist(), self.starts[k:upto], ends[k:upto]):
                yield name, ids[a - self.starts[k]:b - self.starts[k]]
            k = upto


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> list[tuple[str, int, int]]:
    """Encode the texts (null: empty) of ``docs`` (doc_id, text), each followed
    by ``end_id``, to files in ``folder`` that are in ascending doc_id order,
    within and across files.

    Returns (path, documents, tokens) per file, in order.  A task that runs
    again writes a new file; only the listed files count.  An empty table
    gives no file.  Rows without a doc_id are left out, as no file could name
    them.  Other columns of ``docs`` are ignored.
    """
    from cellscope.llm.tokens import cache_of
    bits = max(1, int(max(cache_of(vocabulary).library.get_vocab_size() - 1, end_id)).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, place = pafs.FileSystem.from_uri(folder)
        fs.create_dir(place, recursive=True)
        path, first = f"{uuid.uuid4().hex}.ids", []
        tail = np.array([end_id], np.uint32)

        def documents():
            for batch in batches:
                names = batch["doc_id"].to_pylist()
                for name, ids in zip(names, encode_column(batch["text"], vocabulary)):
                    first.append(name) if not first else None
                    yield name, np.concatenate([np.frombuffer(ids, "<u4"), tail])

        with fs.open_output_stream(f"{place}/{path}") as out:
            n, total = write_file(out, documents(), bits)
        if n:
            yield pa.RecordBatch.from_pydict({"first": pa.array(first, pa.int64()), "path": [path],
                                              "documents": pa.array([n], pa.int64()), "tokens": pa.array([total], pa.int64())})

    ordered = docs.select("doc_id", "text").filter("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "first long, path string, documents long, tokens long").collect()
    return [(f"{folder}/{x.path}", x.documents, x.tokens) for x in sorted(files, key=lambda x: x.first)]


def read_token_files(spark: SparkSession, files: list[tuple[str, int, int]]) -> DataFrame:
    """Per document of the listed files, in their order: doc_id, start (the
    tokens of all documents before it), n_tokens and ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers)."""
    befores = np.cumsum([0, *(n for _, _, n in files)]).tolist()
    listed = spark.createDataFrame([(p, b) for (p, _, _), b in zip(files, befores)], "path string, before long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                fs, place = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(place) as source:
                    rows = []
                    for name, ids in TokenFile(source).documents():
                        rows.append((name, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        before += len(ids)
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (listed.repartition(max(1, len(files)), F.col("path"))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    files = write_token_files(docs, scratch_path(spark, "token-files"), default_vocabulary(), end_id=2)
    return read_token_files(spark, files)
