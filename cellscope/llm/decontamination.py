"""Finding benchmark passages in training texts, also reworded ones.

A spaced seed hashes some of the words in a window and ignores the others, at
fixed places.  A passage with single words replaced still shares seeds with the
original, because some window has the replaced words at ignored places.  Every
seed in common says how passage and text lie to each other; the words are then
compared one by one, and the longest stretch in which enough of them agree counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Places of the words that count in each kind of window.  However the replaced
#: words lie, a stretch that is long and alike enough holds one of these.
MASKS = ((0, 1, 3, 4, 5), (0, 1, 3, 8, 9), (0, 1, 4, 6, 7), (0, 1, 6, 8, 11), (0, 2, 6, 9, 10), (0, 8, 9, 10, 11))
#: A text is contaminated if it has a stretch, from one agreeing word to another,
#: in which so many words agree, and this share of all.
MIN_WORDS, MIN_SHARE = 10, 0.7
#: Up to so many benchmark seeds (16 bytes each) are sent to every executor.
BROADCAST_SEEDS = 1_000_000


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[\x09-\x0D]", " ")), " +")


def seeds(table: DataFrame, keep: list[str]) -> DataFrame:
    """Every seed of ``table`` (which has words), with its place."""
    window = table.filter(F.size("words") >= MIN_WORDS).select(
        *keep, "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1 - min(m[-1] for m in MASKS))).alias("place"))
    hashed = [F.when(F.col("place") + mask[-1] < F.size("words"),
                     F.xxhash64(F.lit(k), *(F.get("words", F.col("place") + i) for i in mask))) for k, mask in enumerate(MASKS)]
    return window.select(*keep, "words", "place", F.explode(F.array(*hashed)).alias("seed")).filter("seed is not null")


def _longest(same: str) -> Column:
    """Number of agreeing words in the longest stretch that is alike enough, as
    an array that is empty without one.  ``same`` has the agreeing places."""
    fits = f"b - a + 1 >= {MIN_SHARE} * (s[b] - s[a] + 1)"
    ends = f"transform(sequence(a + {MIN_WORDS - 1}, size(s) - 1), b -> if({fits}, b - a + 1, 0))"
    every = f"array_max(transform(sequence(0, size(s) - {MIN_WORDS}), a -> array_max({ends})))"
    whole = f"size(s) >= {MIN_SHARE} * (s[size(s) - 1] - s[0] + 1)"
    return F.expr(f"""filter(transform(filter(array({same}), s -> size(s) >= {MIN_WORDS}),
        s -> if({whole}, size(s), {every})), n -> n > 0)""")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold a passage of ``benchmark`` (item_id,
    text), or much of it.

    Returns doc_id, item_id, n_matched (agreeing words of the stretch), n_words
    (of the passage) and start (of the passage's first word, in words of the
    document; negative if the document begins later).  Case and white space
    don't matter.  Null texts and passages under ``MIN_WORDS`` words match nothing.
    Rows with one doc_id count as one document, as do those without any.
    """
    texts = docs.select("doc_id", _words("text").alias("words"))
    items = (benchmark.select("item_id", _words("text").alias("item")).filter(F.size("item") >= MIN_WORDS)
             .groupBy("item").agg(F.array_distinct(F.collect_list("item_id")).alias("item_ids"))
             .withColumn("item_key", F.xxhash64("item")))
    known = seeds(items.select("item_key", F.size("item").alias("n"), F.col("item").alias("words")), ["item_key", "n"]) \
        .select("item_key", "n", "seed", F.col("place").alias("item_place"))
    begin = F.col("place") - F.col("item_place")
    aligned = F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.col("n") + F.least(begin, F.lit(0)))
    columns = ["doc_id", "item_key", begin.alias("start")]
    if known.count() <= BROADCAST_SEEDS:
        hits = seeds(texts, ["doc_id"]).join(F.broadcast(known), "seed").select(*columns, aligned.alias("part"))
        hits = hits.groupBy("doc_id", "item_key", "start").agg(F.first("part").alias("part"))
    else:
        # Texts find their hits again by their words, as rows may lack a doc_id.
        texts = texts.withColumn("text_key", F.xxhash64("words"))
        hits = (seeds(texts, ["text_key"]).drop("words").join(known, "seed").select("text_key", *columns[1:], "n").distinct()
                .join(texts, "text_key").withColumn("place", F.col("start")).withColumn("item_place", F.lit(0))
                .select("doc_id", "item_key", "start", aligned.alias("part")))
    same = "filter(transform(part, (w, i) -> if(w = item[i + greatest(-start, 0)], i, null)), i -> i is not null)"
    return (hits.join(items, "item_key")
            .select("doc_id", "item_ids", F.explode(_longest(same)).alias("n_matched"), F.size("item").alias("n_words"), "start")
            .select("doc_id", F.explode("item_ids").alias("item_id"), "n_matched", "n_words", "start")
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("n_matched", "n_words", "start")).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contaminated(spark.read.parquet(f"{tables}/documents.parquet"),
                        spark.read.parquet(f"{tables}/benchmark.parquet"))
