"""Quality rules: counts that speak for themselves, and how much a text
resembles trusted ones.

Words and pairs of words are hashed into ``BUCKETS`` features.  Two multinomials
over them are counted, one from trusted texts and one from the whole corpus.
The mean log-likelihood ratio over a text's features says whether the trusted
texts or the raw corpus explain it better, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cellscope.llm.words import Block, runs, span_hashes, text_blocks, word_bounds

BUCKETS = 1 << 16
#: A text whose mean ratio is below this is explained better by the corpus.
THRESHOLD = -0.2

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _features(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and every pair of neighbouring words, and the text
    that it belongs to."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs, begin = runs(hashes, first, 2)
    pair_owner = np.repeat(np.arange(len(first) - 1), np.diff(begin))
    return ((np.concatenate([hashes, pairs]) >> np.uint64(48)).astype(np.int64) % BUCKETS,
            np.concatenate([owner, pair_owner]))


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of the buckets in trusted texts and in all texts, as two rows.
    ``docs`` has text and trusted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            for block in text_blocks(batch["text"]):
                starts, ends, first = word_bounds(block)
                bucket, owner = _features(span_hashes(block.data, starts, ends), first)
                total[1] += np.bincount(bucket, minlength=BUCKETS)
                total[0] += np.bincount(bucket[trusted[block.first:][owner]], minlength=BUCKETS)
        seen = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, total[0][seen], total[1][seen])],
                                         ["bucket", "trusted", "every"])

    sums = (docs.select("text", "trusted").mapInArrow(count, "bucket long, trusted long, every long")
            .groupBy("bucket").agg(F.sum("trusted"), F.sum("every")).collect())  # BUCKETS rows at most
    out = np.zeros((2, BUCKETS))
    for bucket, trusted, every in sums:
        out[:, bucket] = trusted, every
    return out


def log_ratio(counts: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each bucket, trusted over all.  Half an
    occurrence is added to each, in proportion to the corpus."""
    share = (counts[1] + 0.5) / (counts[1] + 0.5).sum()
    if not counts[0].sum():
        return np.zeros(BUCKETS)
    trusted = counts[0] + 200_000 * share  # what is rare in both says little
    return np.log(trusted / trusted.sum() / share)


def text_counts(block: Block, ratio: np.ndarray) -> dict[str, np.ndarray]:
    """The rules' figures for each text of a block."""
    starts, ends, first = word_bounds(block)
    hashes, n = span_hashes(block.data, starts, ends), block.size
    words = np.diff(first)
    owner = np.repeat(np.arange(n), words)

    def per_text(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return sums[block.offsets[1:]] - sums[block.offsets[:-1]]

    space = np.isin(block.data, np.array([0x20, *range(9, 14)], np.uint8))
    chars = per_text(((block.data & 0xC0) != 0x80) & ~space)

    # Lines: spans between line feeds; only those with a word count.
    breaks = np.flatnonzero(block.data == 10)
    line_start = np.union1d(block.offsets[:-1], breaks + 1)
    line_stop = np.concatenate([line_start[1:], [len(block.data)]])
    line_stop -= (line_stop > line_start) & (block.data[np.maximum(line_stop - 1, 0)] == 10) if len(block.data) else 0
    with_word = np.searchsorted(starts, line_stop) > np.searchsorted(starts, line_start)
    line_start, line_stop = line_start[with_word], line_stop[with_word]
    line_owner = np.searchsorted(block.offsets, line_start, "right") - 1
    line = span_hashes(block.data, line_start, line_stop) + line_owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, one = np.unique(line, return_index=True)
    repeated = np.bincount(line_owner, minlength=n) - np.bincount(line_owner[one], minlength=n)

    # Words in a run of five that the text holds more than once.
    five, begin = runs(hashes, first, 5)
    full = np.repeat(words >= 5, np.diff(begin))
    five_owner = np.repeat(np.arange(n), np.diff(begin))
    keys = five + five_owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.sort(keys[full])
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    found = np.zeros(len(keys), bool)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        found = (twice[at] == keys) & full
    hit = np.flatnonzero(found)
    hit += (first[:-1] - begin[:-1])[five_owner[hit]]  # the run's first word
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, np.minimum(hit + 5, len(hashes)), -1)
    again = np.bincount(owner, np.cumsum(cover)[:-1] > 0, n).astype(np.int64)

    bucket, feature_owner = _features(hashes, first)
    features = np.bincount(feature_owner, minlength=n)
    score = np.bincount(feature_owner, ratio[bucket], n) / np.maximum(features, 1)
    return {"n_words": words, "word_chars": chars, "n_symbols": per_text(_SYMBOL[block.data]),
            "n_dup_lines": repeated, "n_repeat_words": again, "log_ratio": score}


def apply_rules(docs: DataFrame, ratio: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Figures and verdict of every text of ``docs`` (doc_id, text).  A null
    or empty text has no words and fails; repeated rows are judged each."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [text_counts(b, ratio) for b in text_blocks(batch["text"])]
            if got:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *(pa.array(np.concatenate([g[k] for g in got])) for k in (*names, "log_ratio"))],
                    ["doc_id", *names, "log_ratio"])

    counted = docs.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, " + ", ".join(f"{k} long" for k in names) + ", log_ratio double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold)))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Judge all documents; trusted are those labelled good and not toxic."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    good = labels.filter("quality = 1 and toxic = 0").select("doc_id").distinct().withColumn("trusted", F.lit(True))
    # The labels grow with the corpus, so they are never broadcast.
    marked = (docs.join(good.hint("shuffle_hash"), "doc_id", "left")
              .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    return apply_rules(docs, log_ratio(ngram_counts(marked)))
