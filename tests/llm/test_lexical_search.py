"""Ranks against plain scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cellscope.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def found_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranks(docs, items, k=10):
    held = [(name, Counter(found_terms(text))) for name, text in docs]
    n, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for name, c in held:
            m = 25 + 75 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in found_terms(text) if c[t])
            scores += [(-score, name is None, name or 0)] if score > 0 else []
        out += [(item, rank, None if missing else name, -score) for rank, (score, missing, name) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("rows", [7, 1 << 13])
def test_ranks_equal_plain_scoring(spark, monkeypatch, rows):
    monkeypatch.setattr(lexical_search, "BLOCK_ROWS", rows)
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", 2)
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 5)
    r = random.Random(8)
    words = [f"W{int(r.paretovariate(0.6)) % 300}é" for _ in range(4000)]
    text = lambda n: " ".join(r.choice(words) + r.choice(["", ",", "-x"]) for _ in range(n))
    docs = [(k, text(r.randint(1, 60))) for k in range(150)]
    # Repeated texts tie; some rows have no text, no doc_id or a long text.
    docs += [(200 + k, docs[5][1]) for k in range(15)] + [(300, None), (301, "..."), (None, docs[7][1]), (302, text(30_000)), (5, docs[5][1])]
    items = [(k, text(r.randint(1, 40))) for k in range(12)] + [(20, docs[5][1] * 2), (21, None), (22, "nowhere"), (23, " ?")]
    found = lexical_search.top_documents(spark.createDataFrame([(a, b, "x") for a, b in docs], "doc_id long, text string, score string"),
                                         spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranks(docs, items))


def test_reading_stops_before_the_lists_end():
    r = np.random.default_rng(1)
    docs, impacts = np.tile(np.arange(5000), 2), r.permutation(10_000) + 1
    impacts[[3, 5003]] = 50_000
    lists = lexical_search.ImpactLists.of(5000, docs, np.repeat([0, 1], 5000), impacts, 2)
    found, scores = lists.best(np.array([0, 1]), np.array([1, 1]), 1, 0)
    assert (found.tolist(), scores.tolist()) == ([3], [100_000])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.top_documents(none, items).count() == 0
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert lexical_search.top_documents(docs, items.limit(0)).count() == 0


def test_stored_tables(spark, small_dir):
    docs = [tuple(x) for x in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(x) for x in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, lexical_search.benchmark_matches(spark, small_dir).collect())) == sorted(plain_ranks(docs, items))
