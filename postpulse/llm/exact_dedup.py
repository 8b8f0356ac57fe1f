"""Exact de-duplication of texts against a persistent index of digests.

The index is a table bucketed and sorted by digest. A batch of documents is
reduced to one row per digest, joined to the index without shuffling the index,
and appended: the index has a row for each digest and batch that holds it, all with
the document that stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import documents, stored, without_ids
from postpulse.session import run_folder

WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def without_white_space(text: Column) -> Column:
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def open_index(spark: SparkSession, name: str, path: str, buckets: int) -> str:
    """Create the digest index at ``path``, or open the one that is there, as table ``name``."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, copies BIGINT, batch STRING) "
        f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, index: str, path: str, batch: str) -> DataFrame:
    """Find the texts of ``docs`` that repeat, in this batch or in the index, and index the new ones.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty. Of equal texts in a batch the longest original stays,
    then the smallest doc_id; a text indexed by an earlier batch is never
    replaced. Returns a row per input row: doc_id, keep_id (the row that
    stays), group_size (copies in this and all other batches indexed so far),
    kept, digest. Running a batch again under its name indexes nothing twice. A repeated row counts as a copy and shares the fate of the
    row that it repeats; a row without a doc_id stays only if none of its copies
    has one. An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.char_length(text).alias("chars"),
            F.unhex(F.sha2(without_white_space(text).cast("binary"), 256)).alias("digest"),
        ),
        "digests",
    )
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id")))
    groups = stored(
        rows.groupBy("digest").agg(best["id"].alias("keep_id"), F.count(F.lit(1)).alias("copies")), "digest_groups"
    )
    known = spark.table(index).groupBy("digest").agg(
        F.max("keep_id").alias("_keep"), F.sum(F.when(F.col("batch") != batch, F.col("copies")).otherwise(0)).alias("_others"),
        F.max(F.col("batch") == batch).alias("_indexed"),
    )
    settled = stored(
        groups.join(known, "digest", "left").select(
            "digest", F.when(F.col("_others").isNull(), F.col("keep_id")).otherwise(F.col("_keep")).alias("keep_id"), "copies",
            (F.col("copies") + F.coalesce("_others", F.lit(0))).alias("group_size"), F.coalesce("_indexed", F.lit(False)).alias("indexed"),
        ),
        "settled_digests",
    )
    settled.where("NOT indexed").select("digest", "keep_id", "copies", F.lit(batch).alias("batch")).write.insertInto(index)
    spark.catalog.refreshTable(index)
    return rows.join(settled.select("digest", "keep_id", "group_size"), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def deduplicate_once(docs: DataFrame) -> DataFrame:
    """``deduplicate`` a single batch against a new index below the shared checkpoint folder."""
    spark = docs.sparkSession
    path = run_folder(spark, "digest_index")
    name = "digest_index_" + path.rsplit("/", 1)[-1]
    open_index(spark, name, path, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return deduplicate(docs, name, path, "first")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the copy of its text that stays."""
    return deduplicate_once(documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    fate = deduplicate_once(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return without_ids(docs, fate.where(~F.col("kept")))
