"""Packing documents into training sequences of a fixed length.

How often each length occurs says all that matters, so the problem is solved
on that histogram, whose size doesn't depend on the number of documents.  A
configuration is a multiset of lengths that fits one sequence.  The linear
program over configurations (cover every length as often as it occurs, with
the fewest sequences) is solved by multiplicative weights: a length's weight
falls by a factor as it gets covered, and a knapsack by dynamic programming
finds the configurations of the greatest weight.  Each is used a whole number of
times; what rounding leaves is packed best-fit, longest first, again by counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cellscope.llm.tokens import default_vocabulary, encode_column
from cellscope.session import stored

#: How much a length's weight falls, as an exponent, until it is covered.
DECAY = 0.1
#: Configurations taken from one run of the dynamic program.
PRICED = 64
#: Pieces of one length that are numbered by one task.
NUMBERED = 50_000


def knapsack_choices(lengths: np.ndarray, values: np.ndarray, capacity: int) -> list[int]:
    """For each room up to ``capacity``, the length (its index) that the most
    valuable content starts with, or -1 if a smaller room is worth as much."""
    value, choice = np.zeros(capacity + 1), [-1] * (capacity + 1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    for room in range(int(lengths[0]), capacity + 1):
        gain = value[room - lengths[:fitting[room]]] + values[:fitting[room]]
        best = int(gain.argmax())
        value[room] = value[room - 1]
        if gain[best] > value[room]:
            value[room], choice[room] = gain[best], best
    return choice


def fractional_cover(lengths: np.ndarray, counts: np.ndarray,
                     capacity: int) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """The linear program's solution: how often each configuration is used,
    the indexes of its lengths, and how often it has each of them.

    Every length is covered exactly.  Each step covers at least one length to
    the end, so there are no more configurations than lengths.
    """
    covered, out = np.zeros(len(lengths)), []
    while True:
        left = np.flatnonzero(covered < counts - 1e-9)
        if not len(left):
            return out
        sizes = lengths[left]
        choice = knapsack_choices(sizes, sizes * np.exp(-DECAY * covered[left] / counts[left]), capacity)
        priced = 0
        for longest in range(len(left) - 1, -1, -1):
            if covered[left[longest]] >= counts[left[longest]] - 1e-9:
                continue
            content, room = [longest], capacity - int(sizes[longest])
            while room > 0:
                if choice[room] < 0:
                    room -= 1
                else:
                    content.append(choice[room])
                    room -= int(sizes[choice[room]])
            used, taken = np.unique(left[content], return_counts=True)
            step = float(((counts - covered)[used] / taken).min())
            if step <= 1e-9 or priced == PRICED:  # the weights are out of date
                break
            covered[used] += step * taken
            out.append((step, used, taken))
            priced += 1


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Best-fit decreasing over counts: (number of sequences, their lengths)."""
    spaces: dict[int, list[tuple[int, list[int]]]] = {}
    for length, left in zip(lengths[::-1].tolist(), counts[::-1].tolist()):
        for space in range(length, capacity):
            while left and spaces.get(space):
                n, content = spaces[space].pop()
                if n > left:
                    spaces[space].append((n - left, content))
                n = min(n, left)
                spaces.setdefault(space - length, []).append((n, [*content, length]))
                left -= n
            if not left:
                break
        while left:
            per = min(capacity // length, left)
            n = left // per
            spaces.setdefault(capacity - per * length, []).append((n, [length] * per))
            left -= n * per
    return [x for group in spaces.values() for x in group]


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(number of sequences, the lengths in each of them), which together hold
    every length as often as the histogram says."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[x] for x in lengths.tolist()], np.int64)
    left, layout = counts.copy(), []
    for step, used, taken in fractional_cover(lengths, counts, capacity):
        times = min(int(step + 1e-6), int((left[used] // taken).min()))
        if times:
            left[used] -= times * taken
            layout.append((times, np.repeat(lengths[used], taken).tolist()))
    return layout + best_fit(lengths[left > 0], left[left > 0], capacity)


def pieces_of(docs: DataFrame, capacity: int, vocabulary: str, end_id: int) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text): a document's ids and
    ``end_id``, cut only if longer than ``capacity``; then all pieces but the
    first have that length.  A null text is empty and so has one token."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for name, ids in zip(batch["doc_id"].to_pylist(), encode_column(batch["text"], vocabulary)):
                ids = memoryview(ids + tail)
                n = len(ids) // 4
                start, stop = 0, (n - 1) % capacity + 1
                for piece in range((n - 1) // capacity + 1):
                    rows.append((name, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + capacity
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None,
                   end_id: int = 0) -> DataFrame:
    """Place every piece of every document in a sequence.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset;
    the pieces of a sequence follow each other from offset 0 without gaps.
    Repeated doc_ids are packed each; an empty table gives no rows.
    """
    pieces = stored(pieces_of(docs, capacity, vocabulary or default_vocabulary(), end_id), "pieces")
    histogram = {x.length: x["count"] for x in pieces.groupBy("length").count().collect()}  # capacity rows at most
    # The k-th piece of a length takes the k-th place that the layout has for it.
    slots, used, sequence = [], dict.fromkeys(histogram, 0), 0
    for times, content in pack_lengths(histogram, capacity):
        offset = 0
        for length in content:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 44) + table[:, 1]

    # Number the pieces of a length in parts, as one length may be very common.
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.ceil(F.col("count") / NUMBERED).cast("long"))
    sizes = pieces.sparkSession.createDataFrame(list(histogram.items()), "length long, count long")
    parted = pieces.join(F.broadcast(sizes), "length").withColumn("part", part).drop("count")
    before = (parted.groupBy("length", "part").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count"))
              .drop("count"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (parted.withColumn("rank", F.row_number().over(order) - 1)
              .join(before, ["length", "part"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            row = table[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
            columns = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
