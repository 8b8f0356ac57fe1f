"""Structured Streaming jobs over posts files arriving in a folder, in ``ingested_at`` order.

Every job checkpoints its progress (and state) in a folder the caller names,
runs with an ``availableNow`` trigger and can be stopped and restarted at any
point: file sinks commit each micro-batch exactly once, and ``foreachBatch``
sinks write each batch into a partition named by its batch id with dynamic
overwrite, so a batch replayed after a failure replaces its own output.

Tables keyed by post id (latest crawl wins, first crawl kept) are merged with each
micro-batch and need no state in the stream. Only narrow rows live in Spark's
state store: first alerts, and the ids of recent hours.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from postpulse.functions import text as T
from postpulse.functions import times as TM
from postpulse.operators.language import detect_language
from postpulse.operators.sentiment import label_sentiment, score_polarity
from postpulse.plans.incremental import merge_recrawls
from postpulse.plans.labelled import dedup_input
from postpulse.plans.labelled import label_posts as labelled_posts
from postpulse.plans.store import RANGE, exists, partitions_in, range_of_id, read_partitions, replace_partitions
from postpulse.session import materialize

POSTS_SCHEMA = StructType([
    StructField("id", LongType()), StructField("author", StringType()), StructField("posted_at", StringType()),
    StructField("replies", LongType()), StructField("likes", LongType()), StructField("retweets", LongType()),
    StructField("text", StringType()), StructField("ingested_at", TimestampType()),
])
# Alerts as logged per batch; a schema is given so a log holding only empty batches still reads.
ALERT_LOG_SCHEMA = "id BIGINT, author STRING, ingested_at TIMESTAMP, likes BIGINT, batch_id BIGINT"
# Size of the files that one micro-batch takes; with it, the state and memory that a batch needs are bounded.
BATCH_BYTES = 1 << 30


def posts_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Posts files appended to ``source`` (Parquet), oldest file first.

    A micro-batch takes files of up to ``batch_bytes`` together, so its tasks share
    the work and small files do not cost a batch each.
    """
    return spark.readStream.schema(POSTS_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_writer(path: str):
    """A foreachBatch function storing each micro-batch in partition ``batch_id`` (replays overwrite it)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    return write


# ---- stateless jobs -------------------------------------------------------------------------------


def validity(df: DataFrame) -> DataFrame:
    date = T.calendar_date(F.col("posted_at"))
    counters_ok = F.lit(True)
    for c in ("replies", "likes", "retweets"):
        counters_ok = counters_ok & F.col(c).isNotNull() & (F.col(c) >= 0)
    valid = F.col("text").isNotNull() & ~T.is_blank(F.col("text")) & date.isNotNull() & counters_ok
    return df.withColumn("date", date).withColumn("valid", F.coalesce(valid, F.lit(False)))


def ingest_posts(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Append arriving rows, with calendar date and validity flag, to the raw posts table."""
    _run(validity(posts_stream(spark, source)).writeStream.format("parquet").option("path", table), checkpoint)


def labelled_rows(posts: DataFrame, profiles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Language, cleaned text, polarity, sentiment code and date for every row (no filter, no dedup)."""
    tagged = detect_language(posts, profiles).withColumn("text", T.clean_text(F.col("text")))
    return label_sentiment(score_polarity(tagged, lexicon)).select(
        "id", "ingested_at", T.calendar_date(F.col("posted_at")).alias("date"), "lang", "text", "polarity", "sentiment_label"
    )


def label_posts(spark: SparkSession, source: str, profiles: DataFrame, lexicon: DataFrame, table: str, checkpoint: str) -> None:
    """Append the labelled form of arriving rows to ``table``, one partition ``batch_id`` per micro-batch.

    Each micro-batch is labelled as a table of its own, so it may be joined
    with word lists and lexicons of any size.
    """
    write = _batch_writer(table)

    def label(batch: DataFrame, batch_id: int) -> None:
        write(labelled_rows(batch, profiles, lexicon), batch_id)

    _run(posts_stream(spark, source).writeStream.foreachBatch(label), checkpoint)


# ---- jobs that keep a table current ---------------------------------------------------------------


def language_counts(spark: SparkSession, source: str, profiles: DataFrame, table: str, checkpoint: str) -> None:
    """Rows per detected language so far; the complete counts table is rewritten after each batch.

    The counts of each batch are kept beside the table, a few rows each, so a
    batch that is replayed replaces its own counts.
    """
    log = f"{table.rstrip('/')}-batches"

    def write(batch: DataFrame, batch_id: int) -> None:
        _batch_writer(log)(detect_language(batch, profiles).groupBy("lang").count(), batch_id)
        counts = spark.read.schema("lang string, count bigint, batch_id bigint").parquet(log)
        counts.groupBy("lang").agg(F.sum("count").alias("count")).write.mode("overwrite").parquet(table)

    _run(posts_stream(spark, source).writeStream.foreachBatch(write), checkpoint)


def _first_copies(posts: DataFrame, profiles: DataFrame, lexicon: DataFrame, lang: str) -> DataFrame:
    """Date and label of non-repost rows in ``lang``, as structs whose greatest is the first crawl of an id.

    Texts are left behind: a hash of the row decides between copies that tie.
    """
    rows = dedup_input(posts, profiles, lang).withColumn("row_hash", F.xxhash64("author", "posted_at", "text"))
    return labelled_posts(rows, lexicon).select("id", F.struct(
        (-F.unix_micros("ingested_at")).alias("age"), F.col("likes").isNotNull().alias("has_likes"), "likes", "replies",
        "retweets", "row_hash", "ingested_at", "date", "sentiment_label",
    ).alias("first"))


def daily_sentiment_counts(spark: SparkSession, source: str, profiles: DataFrame, lexicon: DataFrame, out: str,
                           checkpoint: str, lang: str = "en") -> None:
    """Keep date and label of the earliest-ingested copy of each post in ``lang`` that is no repost.

    ``out/kept`` has one row per id. ``out/late`` has those that arrived over 48
    hours after their day ended, one row per id as well. Both are merged per
    batch, so a replayed batch or a post crawled again adds no row.
    """
    kept, late = os.path.join(out, "kept"), os.path.join(out, "late")

    def merge(batch: DataFrame, batch_id: int) -> None:
        copies = materialize(_first_copies(batch, profiles, lexicon, lang))
        id_range = range_of_id(spark, copies, kept)
        ranges = partitions_in(copies.select(id_range.alias(RANGE)))
        stored = read_partitions(spark, kept, ranges)
        if stored is not None:
            copies = copies.unionByName(stored.select("id", "first"))
        merged = materialize(copies.groupBy("id").agg(F.max("first").alias("first")).withColumn(RANGE, id_range))
        replace_partitions(merged.filter(_is_late()).select("id", "first.*", RANGE), late, ranges)
        replace_partitions(merged, kept, ranges)

    _run(posts_stream(spark, source).writeStream.foreachBatch(merge), checkpoint)


def _is_late() -> Column:
    """Whether a kept post arrived later than its date plus 3 days at 00:00 UTC; false without a date."""
    deadline = (F.unix_date("first.date").cast("bigint") + 3) * F.lit(86_400_000_000)
    return F.coalesce(F.unix_micros("first.ingested_at") >= deadline, F.lit(False))


def read_daily_sentiment_counts(spark: SparkSession, out: str) -> DataFrame:
    """On-time posts per date and sentiment code."""
    on_time = spark.read.parquet(os.path.join(out, "kept")).filter(F.col("first.date").isNotNull() & ~_is_late())
    return on_time.groupBy("first.date", "first.sentiment_label").agg(F.count(F.lit(1)).alias("count"))


def read_late_posts(spark: SparkSession, out: str) -> DataFrame:
    """Posts that arrived too late to be counted, one row per id."""
    late = spark.read.schema("id bigint, ingested_at timestamp, date date, sentiment_label int").parquet(os.path.join(out, "late"))
    return late.select("id", "ingested_at", "date", "sentiment_label")


def upsert_posts(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Merge each batch into the current-posts table at ``out``; read it with ``incremental.read_current_posts``."""
    stream = posts_stream(spark, source)
    _run(stream.writeStream.foreachBatch(lambda batch, batch_id: merge_recrawls(spark, batch, out)), checkpoint)


def viral_alerts(spark: SparkSession, source: str, out: str, checkpoint: str, threshold: int = 1000) -> None:
    """One alert per id: its earliest crawl with at least ``threshold`` likes (ties: largest likes).

    The earliest qualifying crawl per id lives in the state store; a batch
    appends alerts only for ids no earlier batch alerted.
    """
    s = posts_stream(spark, source).filter(F.col("likes") >= threshold).select("id", "author", "ingested_at", "likes")
    order = F.struct(-F.unix_micros(F.col("ingested_at")), F.col("likes"), F.col("author"))
    first = s.groupBy("id").agg(F.max_by(F.struct("author", "ingested_at", "likes"), order).alias("r")).select("id", "r.*")
    path = out

    def write(batch: DataFrame, batch_id: int) -> None:
        if exists(spark, path):
            earlier = spark.read.schema(ALERT_LOG_SCHEMA).parquet(path).filter(F.col("batch_id") < batch_id).select("id")
            batch = batch.join(earlier, "id", "left_anti")
        _batch_writer(path)(batch, batch_id)

    _run(first.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_viral_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ALERT_LOG_SCHEMA).parquet(out).select("id", "author", "ingested_at", "likes")


def hourly_volume(spark: SparkSession, source: str, out: str, checkpoint: str, lateness_hours: int = 48) -> None:
    """Distinct ids per UTC posting hour, from rows at most 48 hours after the hour ends; later rows go aside.

    On-time rows are de-duplicated per (hour, id) in the state store, whose
    entries expire through a watermark on ``ingested_at`` once no on-time row
    of their hour can still arrive; late rows are logged to a side table.
    """
    s = posts_stream(spark, source)
    fmt = TM.post_time_format(F.col("posted_at"))
    timed = s.withColumn("posted_utc", TM.posted_utc(F.col("posted_at"), fmt)).filter(F.col("posted_utc").isNotNull())
    timed = timed.withColumn("hour", F.window("posted_utc", "1 hour")["start"])
    deadline = F.col("hour") + F.expr(f"INTERVAL {lateness_hours + 1} HOURS")
    timed = timed.withColumn("on_time", F.col("ingested_at") < deadline).select("hour", "id", "ingested_at", "on_time")
    on_time = (
        timed.filter("on_time").withWatermark("ingested_at", f"{lateness_hours + 1} hours")
        .dropDuplicatesWithinWatermark(["hour", "id"]).select("hour", "id")
    )
    late = timed.filter(~F.col("on_time")).select("hour", "id")
    _run(on_time.writeStream.format("parquet").option("path", os.path.join(out, "on_time")), os.path.join(checkpoint, "on_time"))
    _run(late.writeStream.format("parquet").option("path", os.path.join(out, "late")), os.path.join(checkpoint, "late"))


def read_hourly_volume(spark: SparkSession, out: str) -> DataFrame:
    on_time = spark.read.parquet(os.path.join(out, "on_time")).distinct()
    late = spark.read.parquet(os.path.join(out, "late")).distinct().join(on_time, ["hour", "id"], "left_anti")
    posts = on_time.groupBy("hour").agg(F.count(F.lit(1)).alias("posts"))
    late_n = late.groupBy("hour").agg(F.count(F.lit(1)).alias("late"))
    return posts.join(late_n, "hour", "left").select(
        "hour", "posts", F.coalesce(F.col("late"), F.lit(0)).cast("bigint").alias("late")
    )
