"""Row filters, audits and de-duplication of raw posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import text as T


def missing_text(posts: DataFrame, col: str = "text") -> DataFrame:
    """Audit: the rows whose text is NULL; nothing is removed from the input."""
    return posts.filter(F.col(col).isNull())


def drop_reposts(posts: DataFrame, prefix: str = "RT", col: str = "text") -> DataFrame:
    """Drop reposts (text starting with ``prefix``, case-sensitive) and rows with NULL text."""
    return posts.filter(F.col(col).isNotNull() & ~T.is_repost(F.col(col), prefix))


def latest_crawl_order(text: str = "text") -> Column:
    """Order of crawled copies of one post: later ``ingested_at`` wins, then non-NULL likes.

    Copies still tied are ordered by their counters and text so the choice is
    the same on every run and partitioning. ``text`` names the column that holds
    the text as crawled.
    """
    return F.struct(
        F.col("ingested_at"), F.col("likes").isNotNull().alias("has_likes"), F.col("likes"), F.col("replies"),
        F.col("retweets"), F.col("author"), F.col("posted_at"), F.col(text).alias("text"),
    )


def dedup_posts(posts: DataFrame, key: str = "id", text: str = "text") -> DataFrame:
    """One row per ``key``: the latest crawl, by the order of ``latest_crawl_order``.

    The latest copy is the one that no other follows. Rows cross one shuffle by
    ``key`` unsorted; they are sorted after it, where copies lie together.
    """
    copies = Window.partitionBy(key).orderBy(latest_crawl_order(text))
    last = F.lead(F.lit(True)).over(copies).isNull()
    return posts.withColumn("__last", last).where("__last").drop("__last")


def duplicate_counts(posts: DataFrame, keys: Sequence[str] = ("author", "id")) -> DataFrame:
    """Rows per key, keys seen once included; a NULL key value is one group."""
    return posts.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def top_counts(counts: DataFrame, keys: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` largest groups with their rank: count descending, then keys ascending, NULL first.

    Ranked by a top-k sort (``TakeOrderedAndProject``), not by a global sort.
    """
    ordering = [F.desc("count")] + [F.asc_nulls_first(c) for c in keys]
    top = counts.orderBy(*ordering).limit(k)
    w = Window.orderBy(*ordering)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *keys, "count")
