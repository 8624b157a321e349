"""Join of texts whose sets of word n-grams are alike (Jaccard similarity).

1. Texts with the same set are one entry with a number of copies.
2. MinHash bands put entries that may be alike into common buckets.
3. In each bucket every entry is compared with the least one, on the full sets.
   Buckets where that fails for some entry are compared throughout.
4. The links found make up groups.  Within a group all entries are compared,
   so every link counts, also one that shares no bucket.

Comparisons of whole buckets or groups run in blocks of ``BLOCK`` by ``BLOCK``
entries, which return sums and one link per entry, never the pairs.  The links
returned connect all that the block connects.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cellscope.llm.words import mix, runs, span_hashes, text_blocks, word_bounds
from cellscope.operators.components import connected_components
from cellscope.session import stored

WORDS, SIMILARITY, RECALL, HASHES = 5, 0.8, 0.995, 256
BLOCK = 256


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows per band): the most rows, so the fewest false candidates,
    with which pairs at ``similarity`` share a band with probability
    ``recall`` within the given number of hashes."""
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        chance = similarity ** rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows <= hashes:
            best = (bands, rows)
    return best


def _gram_sets(batches: Iterator[pa.RecordBatch], n: int):
    """(ids, hashes of all n-grams, where each text's begin) per block."""
    for batch in batches:
        for block in text_blocks(batch["text"]):
            starts, ends, first = word_bounds(block)
            grams, begin = runs(span_hashes(block.data, starts, ends), first, n)
            yield batch["doc_id"].slice(block.first, block.size), grams, begin


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """doc_id, a digest of the n-gram set (null without words), and the bands."""
    r = np.random.default_rng(11)
    factors = r.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = r.integers(0, 1 << 32, bands * rows, np.uint32)

    def sign(batches):
        for ids, grams, begin in _gram_sets(batches, n):
            some = np.flatnonzero(np.diff(begin))
            if not len(some):
                yield pa.RecordBatch.from_arrays([ids, pa.nulls(len(ids), pa.string()), pa.nulls(len(ids), pa.list_(pa.int64()))],
                                                 ["doc_id", "digest", "bands"])
                continue
            at, short = begin[some], (grams >> np.uint64(32)).astype(np.uint32)
            key = np.zeros((len(some), bands), np.uint64)
            for k in range(bands * rows):
                least = np.minimum.reduceat((short ^ shifts[k]) * factors[k], at)
                key[:, k // rows] = key[:, k // rows] * np.uint64(0xD6E8FEB86659FD93) + least
            key = mix(key + np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            digests = np.full(len(ids), None, object)
            for k in some.tolist():
                own = np.unique(grams[begin[k]:begin[k + 1]])
                digests[k] = f"{len(own)}-{int(mix(own).sum()):x}-{int(mix(own ^ np.uint64(0x5DEECE66D)).sum()):x}"
            lengths = np.zeros(len(ids) + 1, np.int32)
            lengths[some + 1] = bands
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths, dtype=np.int32)), pa.array(key.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(digests, pa.string()), lists], ["doc_id", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, digest string, bands array<long>")


def gram_sets(docs: DataFrame, n: int) -> DataFrame:
    """doc_id and the sorted hashes of its distinct n-grams."""
    def collect(batches):
        for ids, grams, begin in _gram_sets(batches, n):
            own = [np.unique(grams[a:b]).view(np.int64) for a, b in zip(begin[:-1], begin[1:])]
            yield pa.RecordBatch.from_arrays([ids, pa.array(own, pa.list_(pa.int64()))], ["doc_id", "grams"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, grams array<long>")


def alike(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix that says which sets are alike."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        marks = np.zeros((n, 4096), np.float32)
        marks[owner[a:b], column[a:b] - start] = 1
        common += marks @ marks.T
    out = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(out, False)
    return out


def least_connected(found: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """The least entry that each one is connected with, itself included, by the
    links that the matrix ``found`` marks."""
    least = entry
    while True:
        near = np.minimum(least, np.where(found, least, np.iinfo(np.int64).max).min(axis=1))
        if (near == least).all():
            return least
        least = near


def compare_groups(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare all entries of each group (columns key, entry) with each other.

    Returns rows of entry, links and partner: the links of one block count the
    documents alike, copies included; partner is the least entry that the
    block's links connect it with, so that no connection is lost.
    """
    sizes = groups.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = groups.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("entry"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (own.select("key", "entry", "own", other.alias("other"))
              .select("key", "entry", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .join(sets, "entry"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        i, j = int(part.i.iloc[0]), int(part.j.iloc[0])
        found = alike(part.grams.to_list(), similarity)
        if i != j:  # pairs within one block are counted where i = j
            found &= part.own.to_numpy()[:, None] != part.own.to_numpy()
        entry = part.entry.to_numpy()
        out = pd.DataFrame({"entry": entry, "links": found @ part.copies.to_numpy(), "partner": least_connected(found, entry)})
        return out[found.any(axis=1)]

    return placed.groupBy("key", "i", "j").applyInPandas(compare, "entry long, links long, partner long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, n: int = WORDS, recall: float = RECALL) -> DataFrame:
    """Class and number of links of every document.

    ``docs`` has a unique doc_id and text.  Returns doc_id, class_id (the least
    doc_id of all documents that links connect) and n_links (other documents
    at ``similarity`` or more).  A text of fewer than ``n`` words counts as one
    n-gram; a null text or one without words is alike to nothing.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = stored(signatures(docs, n, bands, rows), "signatures")
    entries = (signed.filter("digest is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("entry"), F.count("*").alias("copies"), F.first("bands").alias("bands")))
    entries = stored(entries, "entries")

    placed = entries.select("entry", F.explode("bands").alias("key"))
    buckets = (placed.groupBy("key").agg(F.min("entry").alias("hub"), F.count("*").alias("size"), F.max("entry").alias("top"))
               .filter("size > 1"))
    members = stored(placed.join(buckets, "key"), "members")
    pairs = members.filter("entry != hub").select("entry", "hub").distinct()
    # These ids grow with the corpus, so they are never broadcast.
    wanted = members.select(F.col("entry").alias("doc_id")).distinct().hint("merge")
    sets = stored(gram_sets(docs.join(wanted, "doc_id", "left_semi"), n).withColumnRenamed("doc_id", "entry")
                  .join(entries.select("entry", "copies"), "entry"), "sets")

    hubs = sets.select(F.col("entry").alias("hub"), F.col("grams").alias("hub_grams"))
    common = F.size(F.array_intersect("grams", "hub_grams"))
    union = F.size("grams") + F.size("hub_grams") - common
    checked = stored(pairs.join(sets, "entry").join(hubs, "hub")
                     .select("entry", "hub", (common >= similarity * union - 1e-6).alias("linked")), "checked")
    # Buckets with the same members need one comparison.
    unclear = (members.filter("size > 2").join(checked.filter("not linked"), ["entry", "hub"], "left_semi")
               .select("key").distinct())
    alike_members = (members.join(unclear, "key").groupBy("key")
                     .agg(F.sum(F.xxhash64("entry").cast("decimal(38,0)")).alias("sum"), F.count("*").alias("size"))
                     .groupBy("sum", "size").agg(F.min("key").alias("key")).select("key"))
    others = compare_groups(members.join(alike_members, "key").select("key", "entry"), sets, similarity)
    edges = (checked.filter("linked").select(F.col("entry").alias("a"), F.col("hub").alias("b"))
             .unionByName(others.select(F.col("entry").alias("a"), F.col("partner").alias("b"))))
    groups = stored(connected_components(edges), "groups")

    links = (compare_groups(groups.select(F.col("component").alias("key"), F.col("node").alias("entry")), sets, similarity)
             .groupBy("entry").agg(F.sum("links").alias("links")))
    classes = (entries.select("digest", "entry", "copies")
               .join(groups.withColumnRenamed("node", "entry"), "entry", "left").join(links, "entry", "left")
               .select("digest", F.coalesce("component", "entry").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.select("doc_id", "digest").join(classes, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
