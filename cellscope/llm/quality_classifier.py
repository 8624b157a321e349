"""A byte-level convolutional network that scores a text's quality.

Filters over ``WIDTH`` neighbouring bytes run over the whole text.  Their
greatest responses are taken per cell of ``CELL`` bytes; two neighbouring cells
make a chunk, so chunks overlap by half.  A small dense layer turns each chunk's
responses and length into log-odds, and the mean over all chunks gives the
text's probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cellscope.llm.sampling import bounded_sample, remainder
from cellscope.llm.words import Block, text_blocks

WIDTH, FILTERS, HIDDEN, CELL = 5, 24, 16, 256
#: Labelled texts of each class that the network learns from, and the chunks of
#: each.  A text of more chunks gives that many at equal distances from its start
#: to its end.
PER_CLASS, CHUNKS = 3000, 32


@dataclass
class Network:
    """table[k, b]: what byte b adds to each filter at place k."""

    table: np.ndarray
    bias: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 7) -> Network:
        r = np.random.default_rng(seed)
        parts = (r.normal(0, 0.3, (WIDTH, 256, FILTERS)), np.zeros(FILTERS), r.normal(0, 0.3, (FILTERS + 1, HIDDEN)),
                 np.zeros(HIDDEN), r.normal(0, 0.3, HIDDEN), np.zeros(1))
        return cls(*(p.astype(np.float32) for p in parts))

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at each place where ``WIDTH`` bytes follow."""
        n = data.shape[-1] - WIDTH + 1
        out = self.table[0].take(data[..., :n], axis=0)
        for k in range(1, WIDTH):
            out += self.table[k].take(data[..., k:k + n], axis=0)
        return out

    def log_odds(self, pooled: np.ndarray, share: np.ndarray) -> np.ndarray:
        """``share``: how much of a chunk's greatest length there is."""
        inputs = np.column_stack([np.maximum(pooled + self.bias, 0), share])
        return np.tanh(inputs @ self.inner + self.inner_bias) @ self.outer + self.outer_bias

    def score(self, block: Block) -> np.ndarray:
        """Probability of each text of a block.  A text under ``WIDTH`` bytes
        counts as one chunk without any response."""
        usable = np.maximum(np.diff(block.offsets) - WIDTH + 1, 0)
        cells = -(-usable // CELL)
        first = np.concatenate([[0], np.cumsum(cells)])
        owner = np.repeat(np.arange(block.size), cells)
        starts = block.offsets[owner] + CELL * (np.arange(first[-1]) - first[owner])
        stops = np.minimum(starts + CELL, (block.offsets[:-1] + usable)[owner])
        pooled = np.empty((first[-1], FILTERS), np.float32)
        for a in range(0, len(starts), 256):  # as many cells as a processor's cache holds
            b = min(a + 256, len(starts))
            got = self.responses(block.data[starts[a]:stops[b - 1] + WIDTH - 1])
            for k in range(a, b):
                got[starts[k] - starts[a]:stops[k] - starts[a]].max(axis=0, out=pooled[k])
        last = np.zeros(len(pooled), bool)
        last[first[1:][cells > 0] - 1] = True
        after = np.minimum(np.arange(len(pooled)) + 1, len(pooled) - 1)
        chunks = np.where(last[:, None], pooled, np.maximum(pooled, pooled[after]))
        length = (stops - starts) + np.where(last, 0, (stops - starts)[after])
        counted = ~last | (cells[owner] == 1)  # a text's last cell ends the chunk before
        total = np.bincount(owner, self.log_odds(chunks, length / (2 * CELL)) * counted, block.size)
        n = np.bincount(owner, counted, block.size)
        nothing = self.log_odds(np.full((1, FILTERS), -np.inf, np.float32), np.zeros(1))[0]
        odds = np.where(n > 0, total / np.maximum(n, 1), nothing)
        return 1 / (1 + np.exp(-odds))


def text_chunks(text: str) -> Column:
    """The bytes of a text column in chunks of two cells, at most ``CHUNKS``.
    A null text is empty and has one empty chunk."""
    data = f"encode(coalesce({text}, ''), 'UTF-8')"
    chunks = f"greatest(1, ceil((octet_length({data}) - {CELL}) / {2 * CELL}))"
    return F.expr(f"""transform(sequence(0, least({CHUNKS}, {chunks}) - 1), k -> substring(
        {data}, 1 + {2 * CELL} * int(k * greatest(1, {chunks} / {CHUNKS})), {2 * CELL}))""")


def examples(texts: list[list[bytes]], labels: list[int], r: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All chunks, how many places of each the filters fit, and the labels.
    Of each text a short cut is added, so that the network learns not to take
    a short text for a monotonous one."""
    chunks, places, marks = [], [], []
    for text, label in zip(texts, labels):
        some = text[int(r.integers(0, len(text)))]
        short = some[int(r.integers(0, max(1, len(some) - 40))):][:int(r.integers(WIDTH, 250))]
        for part in (short, *text):
            if len(part) >= WIDTH:
                chunks.append(np.pad(np.frombuffer(part, np.uint8), (0, 2 * CELL + WIDTH - 1 - len(part))))
                places.append(len(part) - WIDTH + 1)
                marks.append(label)
    return (np.array(chunks, np.uint8).reshape(-1, 2 * CELL + WIDTH - 1), np.array(places), np.array(marks, np.float32))


def train(texts: list[list[bytes]], labels: list[int], epochs: int = 4, batch: int = 64,
          rate: float = 0.01, seed: int = 7) -> Network:
    """Fit to the chunks of each text by Adam.  Both classes weigh the same.  Without texts of both, the
    network answers 0.5 throughout."""
    net, r = Network.fresh(seed), np.random.default_rng(seed)
    chunks, places, marks = examples(texts, labels, r)
    if len({*marks.tolist()}) < 2:
        net.outer[:] = 0
        return net
    share = marks.mean()
    weight = np.where(marks > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    params = [net.table, net.bias, net.inner, net.inner_bias, net.outer, net.outer_bias]
    slow, fast, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    total = epochs * -(-len(chunks) // batch)
    for _ in range(epochs):
        order = r.permutation(len(chunks))
        for at in range(0, len(order), batch):
            pick = order[at:at + batch]
            x, y, w = chunks[pick], marks[pick], weight[pick]
            got = net.responses(x)
            got[np.arange(got.shape[1]) >= places[pick][:, None]] = -np.inf
            where = got.argmax(axis=1)
            raw = np.take_along_axis(got, where[:, None], 1)[:, 0] + net.bias
            pooled = np.column_stack([np.maximum(raw, 0), places[pick] / np.float32(2 * CELL)])
            inner = np.tanh(pooled @ net.inner + net.inner_bias)
            p = 1 / (1 + np.exp(-(inner @ net.outer + net.outer_bias)))
            d = (p - y) * w / len(pick)
            d_inner = d[:, None] * net.outer * (1 - inner ** 2)
            d_pooled = (d_inner @ net.inner[:-1].T) * (raw > 0)
            d_table = np.zeros_like(net.table)
            rows = np.arange(len(pick))[:, None]
            for k in range(WIDTH):
                np.add.at(d_table[k], (x[rows, where + k], np.arange(FILTERS)), d_pooled)
            grads = [d_table, d_pooled.sum(0), pooled.T @ d_inner, d_inner.sum(0), inner.T @ d, d.sum(keepdims=True)]
            step += 1
            now = rate * (1 - step / (total + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for p_, g, m, v in zip(params, grads, slow, fast):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p_ -= now * m / (np.sqrt(v) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """Learn from labelled rows: ``labels`` has doc_id and quality (0 or 1;
    rows with null are ignored), ``docs`` doc_id and text.  At most
    ``PER_CLASS`` rows of each class are used."""
    labelled = labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = [bounded_sample(labelled.filter(F.col("quality") == k), "doc_id", PER_CLASS) for k in (0, 1)]
    # The chosen ids are few enough to send to every executor.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .select("doc_id", text_chunks("text").alias("chunks"), "quality").orderBy("doc_id", "chunks").collect())
    return train([x.chunks for x in rows], [x.quality for x in rows])


def score_documents(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``score``, the probability that a text is good, to doc_id.  Null
    and empty texts get a score too; repeated rows are scored each."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [network.score(b) for b in text_blocks(batch["text"])]
            if got:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(got).astype(float))],
                                                 ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents; a third of the labels is held out for testing."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    network = fit(docs, labels.filter(remainder("doc_id", 3) != 1))
    return score_documents(docs, network).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
