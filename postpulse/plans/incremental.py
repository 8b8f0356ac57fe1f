"""Incremental maintenance: merge batches of crawled rows into stored tables instead of rebuilding them.

A merge reads only the id ranges that a batch touches (see
``postpulse.plans.store``), combines them with the batch by the same rule a
full rebuild uses, and overwrites just those partitions. Every merge is
idempotent: merging a batch twice, or cutting the rows into different batches,
gives the same tables.

The daily trend is recounted for the dates a batch touches. These are noted
before labelled posts change, and noted as done after the trend is written, so a
merge that was interrupted is completed by the next one. A date that loses all
its posts leaves the trend.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators import crawl as C
from postpulse.operators.prepare import dedup_posts
from postpulse.operators.trend import LABEL_COLUMNS
from postpulse.plans.labelled import LABELLED_COLUMNS, dedup_input, label_posts
from postpulse.plans.store import RANGE, exists, partitions_in, range_of_id, read_partitions, replace_partitions
from postpulse.session import materialize

# Raw columns kept beside labelled posts so later copies can be ordered by the full crawl rule.
_ORDER_COLUMNS = ["posted_at", "raw_text"]


# ---- current posts -------------------------------------------------------------------------------


def merge_recrawls(spark: SparkSession, batch: DataFrame, target: str, deleted: DataFrame | None = None) -> None:
    """Merge raw posts rows into the current-posts store at ``target``, without the ids in ``deleted``.

    Stored and new rows cross one shuffle by id and are written once.
    """
    path = os.path.join(target, "state")
    id_range = range_of_id(spark, batch, target)
    stored = read_partitions(spark, path, partitions_in(batch.select(id_range.alias(RANGE))))
    rows = batch.select(*C.CRAWL_COLUMNS)
    if stored is not None:
        rows = rows.unionByName(stored.select(*C.CRAWL_COLUMNS))
    replace_partitions(C.crawl_log(without(rows, deleted)).withColumn(RANGE, id_range), path)


def without(rows: DataFrame, deleted: DataFrame | None) -> DataFrame:
    return rows if deleted is None else rows.join(deleted, "id", "left_anti").select(*rows.columns)


def read_current_posts(spark: SparkSession, target: str) -> DataFrame:
    return C.current_crawls(spark.read.parquet(os.path.join(target, "state")))


# ---- labelled posts and the daily trend ----------------------------------------------------------


def _labelled_candidates(batch: DataFrame, profiles: DataFrame, lexicon: DataFrame, lang: str) -> DataFrame:
    kept = dedup_input(batch, profiles, lang).withColumn("raw_text", F.col("text"))
    return label_posts(kept, lexicon).select(*LABELLED_COLUMNS, *_ORDER_COLUMNS)


def merge_labelled(spark: SparkSession, batch: DataFrame, profiles: DataFrame, lexicon: DataFrame, target: str,
                   trend: str | None = None, lang: str = "en", deleted: DataFrame | None = None) -> None:
    """Merge raw rows into the labelled-posts store (and, if given, the daily trend store), without ``deleted`` ids."""
    id_range = range_of_id(spark, batch, target)
    stored = read_partitions(spark, target, partitions_in(batch.select(id_range.alias(RANGE))))
    rows = _labelled_candidates(batch, profiles, lexicon, lang)
    if stored is not None:
        rows = rows.unionByName(stored.drop(RANGE))
    if trend is not None:
        touched = batch.select(T.calendar_date(F.col("posted_at")).alias("date"))
        if stored is not None:
            touched = touched.union(stored.select("id", "date").join(batch.select("id"), "id", "left_semi").select("date"))
        note_dates(touched, trend)
    # The text as crawled is kept only where cleaning changed it.
    as_crawled = F.coalesce("raw_text", "text")
    merged = dedup_posts(without(rows, deleted).withColumn("raw_text", as_crawled), text="raw_text")
    changed = F.when(F.col("raw_text") != F.col("text"), F.col("raw_text"))
    replace_partitions(merged.withColumn("raw_text", changed).withColumn(RANGE, id_range), target)
    if trend is not None:
        recount_trend(spark, target, trend)


def _noted(trend: str, what: str) -> str:
    return f"{trend.rstrip('/')}-{what}"


def note_dates(rows: DataFrame, trend: str) -> None:
    """Note the dates whose counts change once ``rows`` enter or leave the labelled posts."""
    dates = rows.select("date").where("date IS NOT NULL").distinct()
    dates.withColumn("merge", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(_noted(trend, "touched"))


def recount_trend(spark: SparkSession, target: str, trend: str) -> None:
    """Count the labelled posts at ``target`` anew for all dates that merges touched and no trend was written for."""
    touched = spark.read.parquet(_noted(trend, "touched"))
    if exists(spark, _noted(trend, "done")):
        touched = touched.join(spark.read.parquet(_noted(trend, "done")), "merge", "left_anti")
    touched = materialize(touched)
    dates = partitions_in(touched, "date")
    counts = spark.read.parquet(target).filter(F.col("date").isin(dates)).groupBy("date").agg(
        *[F.count_if(F.col("sentiment_label") == F.lit(v)).cast("bigint").alias(n) for n, v in LABEL_COLUMNS]
    )
    replace_partitions(materialize(counts), trend, dates, "date")
    touched.select("merge").distinct().write.mode("append").parquet(_noted(trend, "done"))


def read_labelled(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*LABELLED_COLUMNS)


def read_trend(spark: SparkSession, trend: str) -> DataFrame:
    return spark.read.parquet(trend).select("date", *[n for n, _ in LABEL_COLUMNS])
