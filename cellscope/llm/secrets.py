"""Finding credentials in texts.

Some patterns speak for themselves.  Others are weak: a short password, an
identifier in capitals or 40 random characters may be anything.  But a
credential has parts (an access identifier, a secret, an endpoint), so a weak
candidate is reported if a part of another sort lies within ``SCOPE``
characters.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cellscope.session import stored

SCOPE = 400

_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(rb"[0-9a-f]{16,}")
_KEYWORD = re.compile(rb"pass|secret|token|api")
#: Weak candidates and endpoints: the sort of part, and its pattern.
_WEAK = (
    ("access", re.compile(rb"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])[A-Z0-9]{16,32}(?![A-Za-z0-9])")),
    ("access", re.compile(rb"(?i:client_id|access_?key_?id|user_?name)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.@-]{3,}")),
    ("secret", re.compile(rb"(?<![A-Za-z0-9/+=])(?=[A-Za-z/+]*[0-9])(?=[a-z0-9/+]*[A-Z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])")),
)
_ENDPOINT = re.compile(rb"[a-z][a-z0-9+]{1,9}://[^\x00-\x20\"'<>]+")

#: Kinds in the order in which spans with one start are listed, and their sort.
KINDS = {"assign": "secret", "access": "access", "hex": "secret", "linked_access": "access", "linked_secret": "secret"}
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("parts", pa.list_(pa.struct([
    ("start", pa.int64()), ("rank", pa.int64()), ("stop", pa.int64()), ("sort", pa.string())])))])


def parts_of(text: str) -> list[tuple[int, int, int, str]]:
    """(start, rank of the kind, end, sort) of everything found in a text, in
    code points.  Endpoints have rank -1."""
    data, found, kinds = text.encode(), [], list(KINDS)
    small = data.lower()
    if _KEYWORD.search(small):
        for m in _ASSIGN.finditer(data):
            if m.end(1) - m.start(1) >= 12:
                found.append((m.start(), 0, m.end(), "secret"))
            elif m.end(1) - m.start(1) >= 6:
                found.append((m.start(), 4, m.end(), "secret"))
    if b"AKIA" in data:
        found += [(m.start(), 1, m.end(), "access") for m in _ACCESS.finditer(data)]
    found += [(m.start(), 2, m.end(), "secret") for m in _HEX.finditer(data)]
    for sort, pattern in _WEAK:
        found += [(m.start(), kinds.index(f"linked_{sort}"), m.end(), sort) for m in pattern.finditer(data)]
    if b"://" in data:
        found += [(m.start(), -1, m.end(), "endpoint") for m in _ENDPOINT.finditer(data)]
    # A weak candidate inside a certain one is the same thing.
    starts, stops = [], []
    for a, b in sorted((a, b) for a, rank, b, _ in found if 0 <= rank < 3):
        if stops and a <= stops[-1]:
            stops[-1] = max(stops[-1], b)
        else:
            starts.append(a)
            stops.append(b)

    def alone(a: int, b: int) -> bool:
        before = bisect_left(starts, b)
        return not before or stops[before - 1] <= a

    found = sorted({x for x in found if x[1] < 3 or alone(x[0], x[2])})
    if data.isascii():
        return found
    out, at, chars = {}, 0, 0
    for edge in sorted({e for a, _, b, _ in found for e in (a, b)}):
        chars += len(data[at:edge].decode())
        out[edge], at = chars, edge
    return [(out[a], rank, out[b], sort) for a, rank, b, sort in found]


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Credentials in each text of ``docs`` (a unique doc_id, and text).

    Returns doc_id and spans: start, rank (the place of its kind in ``KINDS``)
    and stop, in code points, in order.  Null and empty texts have none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text in zip(batch["doc_id"], batch["text"]):
                got = parts_of(text.as_py() or "")
                rows.append({"doc_id": name.as_py(), "parts": [dict(zip(("start", "rank", "stop", "sort"), x)) for x in got]})
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    scanned = stored(docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, parts array<struct<start:long,rank:long,stop:long,sort:string>>"), "scanned")
    parts = scanned.select("doc_id", F.inline("parts")).withColumn("cell", F.floor(F.col("start") / scope))
    # Per cell and sort, the outermost parts decide what is near another cell.
    around = parts.groupBy("doc_id", "cell", F.col("sort").alias("other")).agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    near = F.expr(f"other != sort and least(abs(first - start), abs(last - start)) <= {scope} or other != sort and cell = own")
    linked = (parts.filter("rank >= 3").withColumnRenamed("cell", "own")
              .withColumn("cell", F.explode(F.array(*(F.col("own") + k for k in (-1, 0, 1)))))
              .join(around, ["doc_id", "cell"]).filter(near)
              .groupBy("doc_id").agg(F.collect_set(F.struct("start", "rank", "stop")).alias("linked")))
    sure = F.transform(F.filter("parts", lambda p: p["rank"].between(0, 2)), lambda p: p.dropFields("sort"))
    none = F.array().cast("array<struct<start:long,rank:long,stop:long>>")
    return scanned.join(linked, "doc_id", "left").select(
        "doc_id", F.array_sort(F.concat(sure, F.coalesce("linked", none))).alias("spans"))


def listed(spans):
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"].cast("int")), s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in all documents, with a digest of those that one pattern
    is enough for."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))

    def number(rank: int):
        # One parameter only: Spark passes a second one the place in the array.
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    count = [number(rank).alias(f"n_{name}") for rank, name in enumerate(("assign", "access", "hex"))]
    sure = F.filter("spans", lambda s: s["rank"] < 3)
    return found.select("doc_id", *count, F.sha2(listed(sure), 256).alias("base_sha256"), listed("spans").alias("spans"))
