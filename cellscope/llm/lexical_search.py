"""Exact top documents for word queries, without scoring every match.

Documents are searched in blocks of bounded size, each by one task.  A block has
one list of matches per query term, with the highest impact first.  A query reads
its lists downwards, all to the same depth.  What a document has shown so far is
its lower score; adding what each list that hasn't shown it could still give at
most makes its upper score.  Reading goes on until every document that can still
reach the best ``k`` has a final score, so members, ties and scores are exact.
A block starts from the k-th score of the task's blocks before it.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with only
A-Z lower-cased.  Scores are whole numbers: with N documents that have a term,
L terms in all of them, n in a document and df documents with a term,

    w = floor(1000 ln((2N + 2) / (2 df + 1)))
    m = 25 + 75 n N div L
    score = sum over query terms of w (10^9 tf div (1000 tf + 8 m))
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cellscope.llm.words import Block, span_hashes, text_blocks, word_bounds

#: Queries that go to the tasks together; more take further passes.
QUERIES_PER_PASS = 5_000
#: A block of documents is searched when it has so many rows or matches.
BLOCK_ROWS, BLOCK_MATCHES = 8_192, 4_000_000
#: Matches read from each list first; then the depth doubles.
FIRST_DEPTH = 64

# Lower-cases A-Z and turns every byte that ends a term into a space.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of a block, and the index of each text's first."""
    data = _TERM_BYTES[block.data]
    starts, ends, first = word_bounds(Block(block.first, data, block.offsets))
    return span_hashes(data, starts, ends), first


@dataclass
class Queries:
    """Bounded queries: ``names`` and, per query, the indices of its distinct
    terms in ``hashes`` (sorted) and how often each occurs in it."""

    names: list[int]
    hashes: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[int, list[str]]]) -> Queries:
        found = []
        for _, texts in rows:
            parts = [terms(block)[0] for block in text_blocks(pa.array(texts, pa.string()))]
            found.append(np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True))
        hashes = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)]))
        return cls([name for name, _ in rows], hashes, [np.searchsorted(hashes, h) for h, _ in found], [n for _, n in found])

    def matches(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text its number of terms; per match of a text with a query term:
        the text, the term's index and its occurrences."""
        found, first = terms(block)
        lengths = np.diff(first)
        if not len(self.hashes):
            return lengths, *(np.zeros(0, np.int64) for _ in range(3))
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        hit = self.hashes[at] == found
        keys = np.repeat(np.arange(block.size), lengths)[hit] * len(self.hashes) + at[hit]
        keys, tf = np.unique(keys, return_counts=True)
        return lengths, keys // len(self.hashes), keys % len(self.hashes), tf


@dataclass
class Corpus:
    """Counts over all documents: ``n`` with a term, ``total`` terms, and the
    documents that hold each query term."""

    n: int
    total: int
    df: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, queries: Queries) -> Corpus:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            df, n, total = np.zeros(len(queries.hashes), np.int64), 0, 0
            for batch in batches:
                for block in text_blocks(batch["text"]):
                    lengths, _, term, _ = queries.matches(block)
                    df += np.bincount(term, minlength=len(df))
                    n, total = n + int((lengths > 0).sum()), total + int(lengths.sum())
            held = np.flatnonzero(df)
            yield pa.RecordBatch.from_pydict({"term": np.append(held, [-1, -2]), "times": np.append(df[held], [n, total])})

        counts = docs.select("text").mapInArrow(count, "term long, times long").groupBy("term").agg(F.sum("times"))
        found = dict(map(tuple, counts.collect()))  # a number per query term
        df = np.array([found.get(k, 0) for k in range(len(queries.hashes))], np.int64)
        return cls(found.get(-1, 0), found.get(-2, 0), df)

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.n + 2) / (2 * df + 1))) for df in self.df.tolist()], np.int64)


@dataclass
class ImpactLists:
    """The matches of some documents by term, highest impact first."""

    size: int
    starts: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(cls, size: int, docs: np.ndarray, term: np.ndarray, impacts: np.ndarray, n_terms: int) -> ImpactLists:
        order = np.lexsort((-impacts, term))
        starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        return cls(size, starts, docs[order], impacts[order])

    def best(self, wanted: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of at least all those that can be among the
        best ``k``, given ``k`` scores of ``least`` or more from elsewhere
        (0: none).  Scores are final and above 0."""
        begin, end = self.starts[wanted], self.starts[wanted + 1]
        held = end > begin
        begin, end, times = begin[held], end[held], times[held]
        lower = np.zeros(self.size, np.int64)
        unseen = np.ones((len(begin), self.size), bool)
        depth, upto = FIRST_DEPTH, begin
        while True:
            since, upto = upto, np.minimum(begin + depth, end)
            read = upto - since
            lists = np.repeat(np.arange(len(begin)), read)
            at = np.arange(read.sum()) + np.repeat(since - np.cumsum(read) + read, read)
            np.add.at(lower, self.docs[at], self.impacts[at] * times[lists])
            unseen[lists, self.docs[at]] = False
            # A list gives an unseen document no more than its next entry.
            more = np.where(upto < end, self.impacts[np.minimum(upto, end - 1)] * times, 0)
            upper = lower + more @ unseen
            bar = max(least, 1, int(np.partition(lower, -k)[-k]) if self.size >= k else 0)
            open_ = np.flatnonzero(upper >= bar)
            if (upper[open_] == lower[open_]).all():
                return open_, lower[open_]
            depth *= 2


def search_blocks(docs: DataFrame, queries: Queries, corpus: Corpus, k: int) -> DataFrame:
    """Per task and query the best ``k`` documents: query, doc_id, score."""
    weights = corpus.weights()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in queries.names]
        waiting, rows, held = [], 0, 0

        def finish() -> None:
            nonlocal waiting, rows, held
            names, nameless, doc, term, impacts = (np.concatenate(x) for x in zip(*waiting))
            lists = ImpactLists.of(rows, doc, term, impacts, len(weights))
            for q, (ids, scores, missing) in enumerate(best):
                found, new = lists.best(queries.terms[q], queries.times[q], k, int(scores[k - 1]) if len(scores) == k else 0)
                ids, scores, missing = np.append(ids, names[found]), np.append(scores, new), np.append(missing, nameless[found])
                order = np.lexsort((ids, missing, -scores))[:k]
                best[q] = ids[order], scores[order], missing[order]
            waiting, rows, held = [], 0, 0

        for batch in batches:
            ids = batch["doc_id"].cast(pa.int64())
            nameless, ids = np.asarray(ids.is_null()), np.asarray(ids.fill_null(0))
            for block in text_blocks(batch["text"]):
                lengths, doc, term, tf = queries.matches(block)
                m = 25 + 75 * lengths * corpus.n // max(corpus.total, 1)
                impacts = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
                part = slice(block.first, block.first + block.size)
                waiting.append((ids[part], nameless[part], doc + rows, term, impacts))
                rows, held = rows + block.size, held + len(doc)
                if rows >= BLOCK_ROWS or held >= BLOCK_MATCHES:
                    finish()
        if rows:
            finish()
        ids, scores, missing = (np.concatenate(x) for x in zip(*best))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), [len(x) for x, _, _ in best])),
                                          pa.array(ids, mask=missing), pa.array(scores)], ["query", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, "query long, doc_id long, score long")


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each item of
    ``items`` (item_id, text): item_id, rank (from 1), doc_id, score.

    Only scores above 0 count; equal ones rank by doc_id, rows without one last.
    Null texts have no terms.  Each row of ``docs`` is a document, also if it
    repeats another's doc_id.  Exact repeats of an item count once; different
    texts of one item_id form one query.  Other columns are ignored.  Queries
    are sent to the tasks ``QUERIES_PER_PASS`` at a time.
    """
    spark = docs.sparkSession
    wanted = items.select("item_id", "text").filter("text is not null").groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts"))
    passes = max(1, math.ceil(wanted.count() / (0.8 * QUERIES_PER_PASS)))
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for p in range(passes):
        rows = wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == p).orderBy("item_id").collect()
        if not rows:
            continue
        queries = Queries.of([(r.item_id, r.texts) for r in rows])
        best = search_blocks(docs, queries, Corpus.of(docs, queries), k)
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        # The first cut shares a query's rows among tasks, the second is small.
        part = best.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
        part = part.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).filter(F.col("rank") <= k)
        ranked = part.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(queries.names)), "query long, item_id long")
        found = found.unionByName(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents for each benchmark passage."""
    return top_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
