"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  ``run`` stores every result as
Parquet before the next stage reads it, so a lost executor costs one stage's
tasks and nothing before them.

Stages accept null and empty texts, empty tables and columns of any other name.
Each row is a document of its own, also if it has no doc_id or one that other
rows have with other texts: a stage tells rows apart by a 64-bit hash of doc_id
and text.  Rows equal in both are copies, of which the search for near
duplicates keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellscope.llm.decontamination import contaminated
from cellscope.llm.near_duplicates import near_duplicates
from cellscope.llm.packing import pack_documents
from cellscope.llm.quality_classifier import fit, score_documents
from cellscope.llm.secrets import find_secrets
from cellscope.session import stored

MASK = "[removed]"


def _rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` in a column ``row``, with its text and, as doc_id,
    the key that tells it apart."""
    parts = [x for c in ("doc_id", "text") for x in (F.col(c), F.col(c).isNull())]
    return docs.select(F.xxhash64(*parts).alias("doc_id"), "text", F.struct("*").alias("row"))


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier finds as likely good as not, or better."""
    network = fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    rows = _rows(docs)
    kept = score_documents(rows, network).filter("score >= 0.5").select("doc_id")
    return rows.join(kept, "doc_id", "left_semi").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = _rows(docs)
    first = near_duplicates(rows).filter("doc_id = class_id").select("doc_id")
    return rows.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    rows = _rows(docs)
    found = contaminated(rows, spark.read.parquet(f"{tables}/benchmark.parquet")).select("doc_id")
    return rows.join(found, "doc_id", "left_anti").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with ``MASK`` in place of each credential."""
    rows = _rows(docs)
    found = find_secrets(rows).filter(F.size("spans") > 0).groupBy("doc_id").agg(F.first("spans").alias("spans"))
    masked = F.expr(f"""aggregate(spans, struct(0L as at, '' as done), (x, s) -> struct(
        greatest(x.at, s.stop) as at,
        if(s.start < x.at, x.done, concat(x.done, substring(text, int(x.at) + 1, int(s.start - x.at)), '{MASK}')) as done),
        x -> concat(x.done, substring(text, int(x.at) + 1)))""")
    changed = {"text": masked, "n_chars": F.length(masked).cast(docs.schema["n_chars"].dataType)}
    return rows.join(found, "doc_id", "left").select(
        *(F.when(F.col("spans").isNotNull(), changed[c]).otherwise(F.col(f"row.{c}")).alias(c) if c in changed
          else F.col(f"row.`{c}`") for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables), "stage")
    return docs
