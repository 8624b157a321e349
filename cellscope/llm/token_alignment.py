"""How the tokens of two vocabularies correspond, over whole texts.

A text is encoded by a byte-level vocabulary (first) and a SentencePiece model
(second).  Places where tokens of both end cut it into groups; tokens of one
group are linked.

Neither vocabulary joins characters across a lone space between two others, so a
text is a row of units that start at such spaces, and each distinct unit is
aligned once per worker.  Within a unit, the libraries' spans give the ends of
tokens.  Spans count whole characters, so where tokens share a character, the
bytes of the tokens decide.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from cellscope.llm.pieces import MARK, default_model, slices, splits_at_marks
from cellscope.llm.tokens import default_vocabulary
from cellscope.session import stored

#: Links in a table of units; when it is full, it starts anew.
KEPT_LINKS = 1_500_000
#: Characters of the texts that are aligned together.
SLICE_CHARS = 2_000_000
#: The most frequent links, which are sent to every executor; others are joined by a shuffle.
FREQUENT_LINKS = 100_000
#: Units that the libraries encode in one call.
JOINED_UNITS = 500
#: Ids of either vocabulary are below 2**ID_BITS.
ID_BITS = 20

_UNIT_END = re.compile(r"(?<=\S) (?=\S)")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable Latin-1 characters are themselves, all others follow from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoding:
    """The tokens of some text by one vocabulary: ``ids``, the byte after each
    token (``ends``), and the bytes of all tokens in a row (``data``).

    ``spans`` are the ends that the library gives, in characters from the
    start of the text; ``chars`` is the byte at which each character starts,
    with the end of the text.  Tokens that share a character have the same end,
    or none before its last token; there, ends follow from the tokens' bytes.
    """

    def __init__(self, ids: list[int], spans: list[int], token_bytes: list[bytes], chars: np.ndarray):
        parts = [token_bytes[k] for k in ids]
        self.ids, self.data = np.array(ids, np.int64), b"".join(parts)
        ends, exact = chars[np.array(spans, np.int64)], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        same = ends[1:] == ends[:-1]
        self.ends = np.where(np.append(False, same) | np.append(same, False), exact, ends)


def common_groups(first: Encoding, second: Encoding) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group of each token of either encoding, and the end of each group."""
    ends = np.intersect1d(first.ends, second.ends, assume_unique=True)
    return np.searchsorted(ends, first.ends), np.searchsorted(ends, second.ends), ends


def spread(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places ``starts[k]`` to ``starts[k] + sizes[k] - 1`` of every k, in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[begins], np.add.reduceat(values[order], begins) if len(begins) else values


class UnitTable(dict):
    """Distinct units and what their alignment gives.

    Items map a unit to its place in ``counts`` (tokens of the first and second
    vocabulary, groups, links, and whether the tokens' bytes differ from the
    text), ``texts`` (the groups as text) and ``starts`` (of its links).  Links
    are distinct id pairs with the times they occur in the unit.
    """

    def __init__(self, vocabulary: str, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        if not splits_at_marks(model):
            raise ValueError(f"pieces of {model} can reach over spaces")
        self.first = Tokenizer.from_file(vocabulary)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=model)
        alphabet, names = byte_alphabet(), map(self.first.id_to_token, range(self.first.get_vocab_size()))
        self.first_bytes = [bytes(alphabet.get(c, 63) for c in name or "") for name in names]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace(MARK, " ").encode()
                             for k in range(self.second.get_piece_size()) for p in [self.second.id_to_piece(k)]]
        # Every id with each mark that can follow it in ``texts``.
        ids = range(max(len(self.first_bytes), len(self.second_bytes)))
        self.written = pa.array([f"{k}{mark}" for k in ids for mark in ",|;"])
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.counts, self.texts = np.zeros((0, 5), np.int64), pa.array([], pa.string())
        self.starts, self.pairs, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, units: list[str]) -> None:
        """Align units that the table lacks."""
        if not units:
            return
        # Units without white space at their ends can be encoded in a row.
        lone, joined = [], []
        for unit in units:
            (lone if unit[0].isspace() or unit[-1].isspace() else joined).append(unit)
        runs = [[unit] for unit in lone] + [joined[k:k + JOINED_UNITS] for k in range(0, len(joined), JOINED_UNITS)]
        if not self._add(runs):
            for unit in units:
                if not self._add([[unit]]):
                    self._append([unit], np.array([[0, 0, 0, 0, 1]]), pa.array([""]), np.zeros(1, np.int64), self.pairs[:0], self.times[:0])

    def _encode(self, texts: list[str], chars: np.ndarray) -> tuple[Encoding, Encoding]:
        a_ids, a_ends, b_ids, b_ends, start = [], [], [], [], 0
        first = self.first.encode_batch(texts, add_special_tokens=False)
        # The model adds the space before a text itself.
        second = self.second.encode([t[1:] for t in texts], num_threads=1, return_type="offset_mapping")
        for text, a, b in zip(texts, first, second):
            a_ids += a.ids
            a_ends += [start + end for _, end in a.offsets]
            b_ids += b["ids"]
            b_ends += [start + 1 + end for _, end in b["offsets"]]
            start += len(text)
        return Encoding(a_ids, a_ends, self.first_bytes, chars), Encoding(b_ids, b_ends, self.second_bytes, chars)

    def _add(self, runs: list[list[str]]) -> bool:
        """Align runs of units; nothing is added if bytes differ anywhere."""
        texts, units = ["".join([" " + u for u in run]) for run in runs], [u for run in runs for u in run]
        data = "".join(texts).encode()
        raw = np.frombuffer(data, np.uint8)
        chars = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))
        a, b = self._encode(texts, chars)
        if a.data != data or b.data != data:
            return False
        a_group, b_group, ends = common_groups(a, b)
        unit = np.searchsorted(chars[np.cumsum([len(u) + 1 for u in units])], ends)
        n_a, n_b = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
        counts = np.stack([np.bincount(unit, x, len(units)) for x in (n_a, n_b, n_a > 0, n_a * n_b, n_a * 0)], 1).astype(np.int64)
        # Links of distinct ids in each group, then of each unit.
        (a_keys, a_times), (b_keys, b_times) = (np.unique(g << ID_BITS | e.ids, return_counts=True) for g, e in ((a_group, a), (b_group, b)))
        group = a_keys >> ID_BITS
        first = np.searchsorted(b_keys >> ID_BITS, np.arange(len(ends) + 1))
        size = np.diff(first)[group]
        at, low = spread(size, first[group]), (1 << ID_BITS) - 1
        keys = np.repeat(unit[group] << 2 * ID_BITS | (a_keys & low) << ID_BITS, size) | b_keys[at] & low
        keys, times = summed(keys, np.repeat(a_times, size) * b_times[at])
        starts = np.searchsorted(keys >> 2 * ID_BITS, np.arange(1, len(units) + 1))
        # The tokens as text: of each group first the one, then the other encoding's.
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        mark = np.concatenate([np.isin(a.ends, ends), 2 * np.isin(b.ends, ends)])
        tokens = self.written.take(pa.array((3 * np.concatenate([a.ids, b.ids]) + mark)[order]))
        held = np.cumsum(np.append(0, counts[:, 0] + counts[:, 1])).astype(np.int32)
        groups = pc.binary_join(pa.ListArray.from_arrays(held, tokens), "")
        self._append(units, counts, groups, starts, keys & (1 << 2 * ID_BITS) - 1, times)
        return True

    def _append(self, units: list[str], counts, texts, starts, pairs, times) -> None:
        self.update(zip(units, range(len(self.texts), len(self.texts) + len(units))))
        self.counts, self.texts = np.concatenate([self.counts, counts]), pa.concat_arrays([self.texts, texts])
        self.starts = np.append(self.starts, starts + len(self.pairs))
        self.pairs, self.times = np.append(self.pairs, pairs), np.append(self.times, times)

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """A row per text: n_a, n_b, n_groups, n_links, groups, and its distinct
        ``pairs`` (first id times 2**ID_BITS, plus the second) with their ``times``."""
        if len(self.pairs) > KEPT_LINKS:
            self.reset()
        split = [_UNIT_END.split(t) if t and MARK not in t else [] for t in texts]
        self.add(list(set().union(*split).difference(self)))
        ends = np.cumsum([0, *map(len, split)])
        flat = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), np.int64, ends[-1])
        row = np.repeat(np.arange(len(texts)), np.diff(ends))
        sums = np.stack([np.bincount(row, self.counts[flat, c], len(texts)) for c in range(5)], 1).astype(np.int64)
        bad = sums[:, 4] > 0
        sums[bad] = 0
        groups = pc.utf8_rtrim(pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), self.texts.take(pa.array(flat))), ""), ";")
        groups = pc.if_else(pa.array(bad), "", groups)
        # Each distinct unit of a text once, then each distinct pair.
        unit, n = np.unique(row * len(self.texts) + flat, return_counts=True)
        row, flat = np.divmod(unit, max(len(self.texts), 1))
        row, flat, n = (x[~bad[row]] for x in (row, flat, n))
        size = self.starts[flat + 1] - self.starts[flat]
        at = spread(size, self.starts[flat])
        keys, times = summed(np.repeat(row, size) << 2 * ID_BITS | self.pairs[at], self.times[at] * np.repeat(n, size))
        held = np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(texts) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(held, pa.array(x)) for x in (keys & (1 << 2 * ID_BITS) - 1, times)]
        return pa.RecordBatch.from_arrays([*(pa.array(sums[:, c]) for c in range(4)), groups, *lists],
                                          ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


_tables: dict[tuple[str, str], UnitTable] = {}


def align_texts(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Align both encodings of each row of ``docs`` (doc_id, text).

    Returns per row doc_id, n_a and n_b (tokens), n_groups, n_links, groups (as
    ``a1,a2|b1;a3|b2,b3``: decimal ids of both in order), and the distinct
    linked id pairs with the times that each occurs: ``pairs`` (first id times
    2**ID_BITS, plus the second) and ``times``.  Rows may repeat a doc_id or lack it.
    Null and empty texts, and texts that one of the encodings can't give back
    (such as those holding U+2581), have no tokens.  Other columns are ignored.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _tables.get((vocabulary, model)) or _tables.setdefault((vocabulary, model), UnitTable(vocabulary, model))
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for start, stop in slices(texts, SLICE_CHARS):
                rows = table.align(texts[start:stop])
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], *rows.columns], ["doc_id", *rows.schema.names])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(align, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                  "n_links long, groups string, pairs array<long>, times array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """Per linked id pair: ``n``, the rows of ``aligned`` that hold it, and
    whether no other pair with its first id has more (``best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", ID_BITS)), "links")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def agreement(aligned: DataFrame) -> DataFrame:
    """How usual each row's links are in all of ``aligned``: its columns but
    ``pairs`` and ``times``, n_best (links that are best for their first id) and
    count_sum (the sum over its links of the rows that hold the same pair)."""
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(link_counts(rows), "counts")
    frequent = F.broadcast(counts.orderBy(F.desc("n"), "pair").limit(FREQUENT_LINKS))
    links = (rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x"))
             .select("row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times")))

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                        F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    rare = links.join(frequent, "pair", "left_anti").join(counts.hint("merge"), "pair")
    both = sums(links.join(frequent, "pair")).unionByName(sums(rare))
    total = both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("pairs", "times").join(total, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the two public vocabularies align on every document, and how usual
    its links are among all documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    aligned = align_texts(docs, default_vocabulary(), default_model())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return agreement(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
