"""A gated recurrent language model that scores whole texts.

Each word belongs to a class.  The network reads the classes so far and gives
the next class's probability; the word's probability within its class comes
from corpus counts.  Their product is the word's probability.

Counts, word classes and the network all come from every training text.  A
bounded sample only gives them a start: the centres of the topics that word
classes follow, and a first network.  Each task then trains that network on all
of its texts, and the mean of their weights is the model.

The ``HEAD`` most frequent words are sent to every task; how often the others
occur is joined in afterwards, as their number grows with the corpus.  All words
outside the head share one class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cellscope.llm.sampling import bounded_sample, remainder
from cellscope.llm.words import Block, lower_ascii, span_hashes, text_blocks, word_bounds
from cellscope.session import stored

HEAD, PRIOR = 1 << 18, 0.1
#: Texts that training starts from, and characters of each.
SAMPLE, EXCERPT = 2500, 4000
COMMON = 2000  # words that tell topics apart
RATE = 0.003  # at which tasks train on
UNITS, TOPICS, SINGLE = 24, 12, 48
END = 1  # stands for a text's end among word hashes


def text_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block, each text followed by ``END``, and offsets."""
    data = lower_ascii(block.data)
    starts, ends, first = word_bounds(block)
    words = span_hashes(data, starts, ends).view(np.int64)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def count_words(docs: DataFrame) -> DataFrame:
    """word (hash) and n of all texts, ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged():
            words, at = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            return words, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)

        for batch in batches:
            for block in text_blocks(batch["text"]):
                held.append(np.unique(text_words(block)[0], return_counts=True))
                size += len(held[-1][0])
                if size > 2_000_000:
                    held = [merged()]
                    size = len(held[0][0])
                    if size > 1_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["word", "n"])
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def head_of(counts: DataFrame, size: int = HEAD) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, at most ``size``, in the order of their hash,
    and their counts."""
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)  # a few hundred rows
    least, total = None, 0
    for x in levels:
        total += x["count"]
        if total > size:
            break
        least = x.level
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = counts.filter(level >= least).toPandas().sort_values("word")
    return rows["word"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


@dataclass
class Head:
    """The most frequent words, in the order of their hash, and their counts."""

    words: np.ndarray
    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each word, or -1 if it isn't among these."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def common(self, size: int) -> np.ndarray:
        return np.argsort(-self.counts, kind="stable")[:size]


@dataclass
class Topics:
    """Centres of groups of texts by the common words that they use."""

    place: np.ndarray  # of each head word among the common ones, or -1
    centres: np.ndarray

    @classmethod
    def of(cls, head: Head, texts: list[np.ndarray], seed: int = 3) -> Topics:
        common = head.common(COMMON)
        place = np.full(len(head.words) + 1, -1)  # the last for words outside the head
        place[common] = np.arange(len(common))
        topics = cls(place, np.zeros((TOPICS, len(common)), np.float32))
        if texts:
            owner, word, use = topics.uses(np.concatenate([head.find(t) for t in texts]),
                                           np.concatenate([[0], np.cumsum([len(t) for t in texts])]))
            x = np.zeros((len(texts), len(common)), np.float32)
            x[owner, word] = use
            x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-6)
            centres = x[np.random.default_rng(seed).choice(len(x), TOPICS, replace=len(x) < TOPICS)]
            for _ in range(15):
                topic = (x @ centres.T).argmax(axis=1)
                centres = np.stack([x[topic == k].sum(0) if (topic == k).any() else centres[k] for k in range(TOPICS)])
                centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-6)
            topics.centres = centres
        return topics

    def uses(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text with each common word that it has, and the square root of how often."""
        word = self.place[ids]
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        pairs, n = np.unique((owner * COMMON + word)[word >= 0], return_counts=True)
        return pairs // COMMON, pairs % COMMON, np.sqrt(n)

    def nearest(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        owner, word, use = self.uses(ids, offsets)
        return np.stack([np.bincount(owner, use * c[word], len(offsets) - 1) for c in self.centres]).argmax(axis=0)


def word_topics(docs: DataFrame, head: Head, topics: Topics) -> tuple[np.ndarray, np.ndarray]:
    """Index of each head word in ``docs``, and the topic it is most typical of."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(head.words) * TOPICS, np.int64)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                hashes, offsets = text_words(block)
                ids = head.find(hashes)
                keys = ids * TOPICS + np.repeat(topics.nearest(ids, offsets), np.diff(offsets))
                keys, n = np.unique(keys[ids >= 0], return_counts=True)
                seen[keys] += n
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array((used // TOPICS).astype(np.int32)), pa.array((used % TOPICS).astype(np.int32)),
                                          pa.array(seen[used])], ["word", "topic", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "word int, topic int, n long")
                    .groupBy("word", "topic").agg(F.sum("n").alias("n")), "topics")
    size = counts.groupBy("topic").agg(F.sum("n").alias("size"))  # a row per topic
    rows = (counts.join(F.broadcast(size), "topic").groupBy("word")
            .agg(F.max(F.struct(F.col("n") / F.col("size"), "topic")).getField("topic").alias("topic")).toPandas())
    return rows["word"].to_numpy(np.int64), rows["topic"].to_numpy(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Recurrent:
    """A gated recurrent unit over class ids with a softmax over classes."""

    gates: np.ndarray  # per class read: update, reset and candidate inputs
    state: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, classes: int, frequency: np.ndarray, seed: int = 5) -> Recurrent:
        r = np.random.default_rng(seed)
        return cls(r.normal(0, 0.3, (classes, 3 * UNITS)).astype(np.float32),
                   r.normal(0, 0.2, (UNITS, 3 * UNITS)).astype(np.float32),
                   np.zeros((UNITS, classes), np.float32), np.log(frequency).astype(np.float32))

    def step(self, h: np.ndarray, read: np.ndarray):
        u = UNITS
        x, s = self.gates[read], h @ self.state
        zr = _sigmoid(x[:, :2 * u] + s[:, :2 * u])
        z, r = zr[:, :u], zr[:, u:]
        c = np.tanh(x[:, 2 * u:] + r * s[:, 2 * u:])
        return c + z * (h - c), z, r, c, s[:, 2 * u:]

    def log_softmax(self, h: np.ndarray) -> np.ndarray:
        y = h @ self.out + self.bias
        y -= y.max(axis=1, keepdims=True)
        return y - np.log(np.exp(y).sum(axis=1, keepdims=True))

    def log_likelihood(self, ids: np.ndarray, offsets: np.ndarray, end: int) -> np.ndarray:
        """Sum over each text's class ids (the last is ``end``).  All texts
        advance together, and each carries its state from start to end."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        at, total = offsets[:-1][order], np.zeros(len(order))
        alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        h, read = np.zeros((len(order), UNITS), np.float32), np.full(len(order), end)
        for t, m in enumerate(alive.tolist()):
            h = self.step(h[:m], read[:m])[0]
            read = ids[at[:m] + t]
            total[:m] += self.log_softmax(h)[np.arange(m), read]
        out = np.zeros(len(order))
        out[order] = total
        return out

    def gradients(self, h: np.ndarray, ids: np.ndarray, end: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Mean gradients over a window (a row per stream, a column per place;
        the last is only predicted) from state ``h``, and the state after it."""
        streams, places = ids.shape[0], ids.shape[1] - 1
        kept, past, states = (ids[:, :-1] != end).T[:, :, None], [], []  # a new text starts afresh
        for t in range(places):
            before = h * kept[t]
            h, *parts = self.step(before, ids[:, t])
            past.append((before, *parts))
            states.append(h)
        now = np.concatenate(states)
        d = np.exp(self.log_softmax(now))
        d[np.arange(len(d)), ids[:, 1:].T.ravel()] -= 1
        d /= len(d)
        back = (d @ self.out.T).reshape(places, streams, UNITS)
        before, z, r, c, s = map(np.stack, zip(*past))
        to_c, to_z, to_r = (1 - z) * (1 - c * c), (before - c) * z * (1 - z), s * r * (1 - r)
        later, (inputs, inner) = np.zeros_like(h), np.empty((2, places, streams, 3 * UNITS), h.dtype)
        for t in range(places - 1, -1, -1):
            g = back[t] + later
            dc = g * to_c[t]
            inputs[t, :, 2 * UNITS:] = dc
            inner[t, :, :UNITS] = g * to_z[t]
            inner[t, :, UNITS:2 * UNITS] = dc * to_r[t]
            inner[t, :, 2 * UNITS:] = dc * r[t]
            later = (g * z[t] + inner[t] @ self.state.T) * kept[t]
        inputs[:, :, :2 * UNITS] = inner[:, :, :2 * UNITS]
        read = np.eye(len(self.gates), dtype=h.dtype)[ids[:, :-1].T.ravel()]
        grads = [read.T @ inputs.reshape(len(now), -1), before.reshape(now.shape).T @ inner.reshape(len(now), -1),
                 now.T @ d, d.sum(0)]
        return grads, h

    def train(self, rows: Iterable[np.ndarray], end: int, rate: float, total: int | None = None,
              streams: int = 64, window: int = 24) -> int:
        """Backpropagation through windows of long rows of texts; the state,
        but no gradient, passes from one window to the next.  The rate falls
        to nothing over ``total`` windows, if given.  Returns the words read."""
        params, step, read = [self.gates, self.state, self.out, self.bias], 0, 0
        slow, fast = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for ids in rows:
            beside = max(1, min(streams, len(ids) // window))
            length = len(ids) // beside
            ids, h = ids[:length * beside].reshape(beside, length), np.zeros((beside, UNITS), np.float32)
            for start in range(0, length - 1, window):
                part = ids[:, start:start + window + 1]
                grads, h = self.gradients(h, part, end)
                step, read = step + 1, read + part[:, 1:].size
                now = rate * (1 - min(step / (total + 1), 1) if total else 1) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for p, g, m, v in zip(params, grads, slow, fast):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= (now * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
        return read

    def trained_on(self, docs: DataFrame, class_rows: Callable[[Block], np.ndarray], end: int) -> Recurrent:
        """Train a copy on all texts of each task and average their weights,
        each counting by the words that it has read."""
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Recurrent(*(p.copy() for p in (self.gates, self.state, self.out, self.bias)))
            read = own.train((class_rows(block) for batch in batches for block in text_blocks(batch["text"])), end,
                             rate=RATE, streams=256)
            if read:
                flat = np.concatenate([p.ravel() for p in (own.gates, own.state, own.out, own.bias)]).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * read),
                                                  pa.array(np.full(len(flat), read))], ["at", "total", "words"])

        rows = (docs.select("text").mapInArrow(learn, "at int, total double, words long").groupBy("at")
                .agg((F.sum("total") / F.sum("words")).alias("mean")).orderBy("at").toPandas())  # a row per weight
        if not len(rows):
            return self
        parts, flat = [], rows["mean"].to_numpy(np.float32)
        for p in (self.gates, self.state, self.out, self.bias):
            parts.append(flat[:p.size].reshape(p.shape))
            flat = flat[p.size:]
        return Recurrent(*parts)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id and text) under a
    model of ``training`` (the same columns).

    Returns doc_id, n_tokens (words and one end), n_known (those that training
    texts have), train_tokens, base_score (by word frequency alone) and score.
    A null text is empty and has only its end.  Every row is scored by itself,
    also if its doc_id is missing or repeated.
    """
    counts = stored(count_words(training), "counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = Head(*head_of(counts))
    n, mass = head.counts, tokens + PRIOR * (distinct + 1)

    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - EXCERPT, F.lit(1))) + 1
    rows = bounded_sample(training.select("doc_id", "text"), "doc_id", SAMPLE).select(
        "doc_id", F.col("text").substr(start.cast("int"), F.lit(EXCERPT)).alias("text")).orderBy("doc_id", "text").collect()
    texts = []
    for block in text_blocks(pa.array([x.text for x in rows], pa.string())):
        hashes, offsets = text_words(block)
        texts += np.split(hashes, offsets[1:-1])

    # Classes: the most frequent words have their own, others go by topic.  The
    # text's end and all words outside the head follow.
    end, rare = SINGLE + TOPICS, SINGLE + TOPICS + 1
    classes = np.full(len(n) + 1, rare)  # the last for words outside the head
    if len(n):
        word, topic = word_topics(training, head, Topics.of(head, texts))
        classes[word] = SINGLE + topic
        single = head.common(SINGLE)
        classes[single] = np.arange(len(single))
        classes[:-1][head.words == END] = end
    share = np.bincount(classes[:-1], n + PRIOR, rare + 1)
    share[rare] = max(mass - share.sum(), PRIOR)
    inside = np.log10((n + PRIOR) / share[classes[:-1]])

    def class_ids(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(hashes == END, end, classes[at])

    def class_rows(block: Block) -> np.ndarray:
        hashes, _ = text_words(block)
        return class_ids(hashes, head.find(hashes))

    network = Recurrent.fresh(rare + 1, np.maximum(share, PRIOR) / np.maximum(share, PRIOR).sum())
    if texts:
        row = np.concatenate(texts)
        row = class_ids(row, head.find(row))
        network.train([row], end, rate=0.01, total=len(row) // (64 * 24) + 1)
        network = network.trained_on(training, class_rows, end)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets, parts = [], [np.zeros(1, np.int64)], []
            for block in text_blocks(batch["text"]):
                hashes, first = text_words(block)
                at = head.find(hashes)
                known = at >= 0
                owner = np.repeat(np.arange(block.size), np.diff(first))
                ids.append(class_ids(hashes, at).astype(np.int16))
                offsets.append(first[1:] + offsets[-1][-1])
                other = np.flatnonzero(~known)
                n_other = np.bincount(owner[other], minlength=block.size)
                inner = owner[known]
                base = np.bincount(inner, np.log10(n[at[known]] + PRIOR), block.size) if len(inner) else np.zeros(block.size)
                own = np.bincount(inner, inside[at[known]], block.size) if len(inner) else np.zeros(block.size)
                parts.append((np.diff(first), np.diff(first) - n_other, base - np.diff(first) * np.log10(mass),
                              own - n_other * np.log10(share[rare]), n_other, hashes[other]))
            if parts:
                length, known, base, own, n_other, other = (np.concatenate(x) for x in zip(*parts))
                own = own + network.log_likelihood(np.concatenate(ids), np.concatenate(offsets), end) / np.log(10)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_other)]).astype(np.int32)), pa.array(other))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (length, known, base, own)), lists],
                                                 ["doc_id", "n_tokens", "n_known", "base", "own", "others"])

    scored = stored(docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base double, own double, others array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    others = (scored.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
              .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + PRIOR)).alias("log_n")))
    log_n = F.coalesce("log_n", F.lit(0.0))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + log_n).alias("base_score"),
        (F.col("own") + log_n).alias("score"))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents; a tenth is held out from training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    scored = score_texts(docs, docs.filter(remainder("doc_id", 10) != 0))
    return scored.withColumn("held_out", remainder("doc_id", 10) == 0)
