"""Find documents that contain items of a benchmark.

An item counts as contained when at least 80 % of its distinct five-word
shingles occur in the document. Candidates come from MinHash sketches: an
item's sketch holds its smallest shingle hashes, as many as its size class needs
so that a containing document must share one of them. A document's sketch holds
its shingle hashes below the largest hash of any item's sketch, so it grows with
the document and finds short items in long texts. Candidates are then verified
on the shingles themselves. An item of fewer than five words is one shingle of its
own length, which is looked for as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import documents, stored, with_ids, without_ids
from postpulse.llm.words import spaced

WORDS = 5
CONTAINMENT = 0.8
#: Upper bounds of size classes grow by this factor.
CLASS_RATIO = 1.25


def _words() -> Column:
    return F.array_remove(F.split(F.lower(spaced(F.col("text"))), r"[^\p{L}\p{M}\p{N}]+"), "")


def shingled(df: DataFrame, key: str, words: int) -> DataFrame:
    """A row per word shingle of each text: the key and columns w0, w1, ...

    Words are runs of letters, marks and digits, in lower case; characters of scripts without spaces
    are words of their own. Texts with fewer words have no row.
    """
    df = df.where(F.col("text").isNotNull()).select(key, _words().alias("_words"))
    count = F.greatest(F.size("_words") - (words - 1), F.lit(0))
    shifted = F.arrays_zip(*[F.slice("_words", i + 1, count).alias(f"w{i}") for i in range(words)])
    return df.select(key, F.inline(shifted).alias(*[f"w{i}" for i in range(words)]))


def _hash(words: int) -> Column:
    return F.xxhash64(*[f"w{i}" for i in range(words)])


def _shingle(words: int) -> Column:
    return F.concat_ws(" ", *[f"w{i}" for i in range(words)])


def _short_items(docs: DataFrame, items: DataFrame, words: int) -> DataFrame | None:
    """Documents that hold items of fewer than ``words`` words, or None if there are no such items."""
    short = stored(items.where(F.size(_words()).between(1, words - 1)).select("item_id", "text", F.size(_words()).alias("words")), "short_items")
    found = None
    for length in sorted(r.words for r in short.select("words").distinct().collect()):
        wanted, held = (shingled(df, key, length).select(key, _shingle(length).alias("shingle"))
                        for df, key in ((short.where(F.col("words") == length), "item_id"), (docs, "doc_id")))
        pairs = held.join(wanted, "shingle").select("doc_id", "item_id").distinct()
        found = pairs if found is None else found.union(pairs)
    one = F.lit(1).cast("bigint")
    return found and found.select("doc_id", "item_id", one.alias("item_shingles"), one.alias("shared_shingles"), F.lit(1.0).alias("containment"))


def find_leaks(docs: DataFrame, items: DataFrame, words: int = WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs``: doc_id, text; ``items``: item_id, text; further columns are
    ignored. Returns doc_id, item_id, item_shingles, shared_shingles,
    containment. Null texts and texts without words match nothing; rows
    that share an id count as one text. Empty tables give no rows.
    """
    item_shingles = stored(
        shingled(items, "item_id", words).select("item_id", _shingle(words).alias("shingle"), _hash(words).alias("hash")).distinct(),
        "benchmark_shingles",
    )
    sizes = item_shingles.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_shingles"))
    class_bound = F.ceil(F.pow(F.lit(CLASS_RATIO), F.ceil(F.log("item_shingles") / F.log(F.lit(CLASS_RATIO)) - 1e-9)))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("hash"))
    sketches = stored(
        item_shingles.withColumn("rank", rank)
        .join(sizes.select(F.col("item_id").alias("_item"), class_bound.alias("bound")), F.col("item_id").eqNullSafe(F.col("_item")))
        .where(F.col("rank") <= F.floor((1 - containment) * F.col("bound") + 1e-9) + 1)
        .select("hash").distinct(),
        "benchmark_sketches",
    )
    highest = sketches.agg(F.max("hash")).first()[0]
    doc_sketches = shingled(docs, "doc_id", words).select("doc_id", _hash(words).alias("hash"))
    if highest is not None:
        doc_sketches = doc_sketches.where(F.col("hash") <= highest)
    candidates = doc_sketches.join(sketches, "hash", "left_semi")
    shared = (
        shingled(with_ids(docs.select("doc_id", "text"), candidates), "doc_id", words)
        .select("doc_id", _shingle(words).alias("shingle"))
        .join(item_shingles.select("item_id", "shingle"), "shingle").distinct()
        .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("shared_shingles"))
    )
    share = F.col("shared_shingles") / F.col("item_shingles")
    found = (
        shared.join(sizes.withColumnRenamed("item_id", "_item"), F.col("item_id").eqNullSafe(F.col("_item")))
        .where(share >= containment - 1e-9)
        .select("doc_id", "item_id", "item_shingles", "shared_shingles", share.alias("containment"))
    )
    short = _short_items(docs, items, words)
    return found if short is None else found.union(short)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return find_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    return without_ids(docs, find_leaks(docs, items))
