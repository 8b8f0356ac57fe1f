"""Validation of raw rows: quarantine tables that name the first rule a row breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import text as T


def post_rule(df: DataFrame):
    counters_bad = F.lit(False)
    for c in ("replies", "likes", "retweets"):
        counters_bad = counters_bad | F.col(c).isNull() | (F.col(c) < 0)
    return (
        F.when(F.col("text").isNull(), "null_text")
        .when(T.is_blank(F.col("text")), "empty_text")
        .when(T.calendar_date(F.col("posted_at")).isNull(), "bad_posted_at")
        .when(counters_bad, "bad_counter")
        .when(F.col("author").isNull(), "null_author")
    )


def validate_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw posts into ``(quarantine, valid)``; quarantine rows carry ``id, ingested_at, reason``."""
    tagged = posts.withColumn("reason", post_rule(posts))
    quarantine = tagged.filter(F.col("reason").isNotNull()).select("id", "ingested_at", "reason")
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    return quarantine, valid


def validate_prices(prices: DataFrame) -> DataFrame:
    """Price bars breaking a rule: null_date, duplicate_date, bad_price or inconsistent_bar (first one wins)."""
    per_date = prices.filter(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("__bars"))
    tagged = prices.join(per_date, "date", "left")
    bad_price = F.lit(False)
    for c in ("open", "high", "low", "close"):
        bad_price = bad_price | F.col(c).isNull() | (F.col(c) <= 0)
    inconsistent = (F.col("high") < F.greatest("open", "close")) | (F.col("low") > F.least("open", "close"))
    reason = (
        F.when(F.col("date").isNull(), "null_date")
        .when(F.col("__bars") > 1, "duplicate_date")
        .when(bad_price, "bad_price")
        .when(inconsistent, "inconsistent_bar")
    )
    return tagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("date", "open", "close", "reason")


def price_calendar_gaps(prices: DataFrame) -> DataFrame:
    """Calendar days with no bar between the first and last priced day, with the length of their gap.

    Each priced day is paired with the next priced day; the days between are
    generated with ``sequence``. The window runs over distinct days only.
    """
    days = prices.filter(F.col("date").isNotNull()).select("date").distinct()
    nxt = F.lead("date").over(Window.orderBy("date"))
    spans = days.withColumn("next", nxt).filter(F.datediff(F.col("next"), F.col("date")) > 1)
    return spans.select(
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next", 1))).alias("date"),
        (F.datediff(F.col("next"), F.col("date")) - 1).cast("int").alias("gap_days"),
    )
