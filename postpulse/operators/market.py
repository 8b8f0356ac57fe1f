"""Daily sentiment series and their pairing with daily price bars.

Price bars and daily series hold one row per calendar day, so their size is
bounded by the calendar, not by the posts: they are broadcast to joins, and
the day-over-day lag runs as a window over days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.sentiment import NEGATIVE, NEUTRAL, POSITIVE

PERIOD_START = dt.date(2014, 9, 17)
PERIOD_END = dt.date(2019, 5, 27)
LAGS = range(-3, 4)


def log_return(prices: DataFrame) -> DataFrame:
    """``var_price = ln(close) - ln(open)`` of the same bar; NULL for missing or non-positive prices."""
    ok = (F.col("open") > 0) & (F.col("close") > 0)
    return prices.select("date", "open", "close", F.when(ok, F.log(F.col("close")) - F.log(F.col("open"))).alias("var_price"))


def in_period(col: str = "date", start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> Column:
    return F.col(col).between(F.lit(start), F.lit(end))


def date_range(labelled: DataFrame, prices: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Labelled posts and price bars of one period, both ends included, as ``(source, id, date)``."""
    posts = labelled.filter(in_period("date", start, end)).select(F.lit("posts").alias("source"), "id", "date")
    bars = prices.filter(in_period("date", start, end)).select(
        F.lit("prices").alias("source"), F.lit(None).cast("bigint").alias("id"), "date"
    )
    return posts.unionByName(bars)


def signed_code(label: Column) -> Column:
    return F.when(label == POSITIVE, F.lit(1.0)).when(label == NEGATIVE, F.lit(-1.0)).when(label == NEUTRAL, F.lit(0.0))


def daily_sentiment_mean(labelled: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END,
                         by: Sequence[str] = ()) -> DataFrame:
    """Per date in the period: ``n``, ``sent_avg`` (mean code 0/1/2) and ``sent_signed`` (mean of -1/+1/0)."""
    return (
        labelled.filter(in_period("date", start, end))
        .groupBy(*by, "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("sentiment_label").cast("double")).alias("sent_avg"),
            F.avg(signed_code(F.col("sentiment_label"))).alias("sent_signed"),
        )
    )


def sentiment_change(daily: DataFrame, value: str = "sent_avg", by: Sequence[str] = ()) -> DataFrame:
    """``prec_value`` = value of the previous date with posts, ``var_sent`` = the difference; NULL on the first date."""
    w = Window.partitionBy(*by).orderBy("date")
    prev = F.lag(value).over(w)
    return daily.select(*by, "date", F.col(value).alias("sent_avg"), prev.alias("prec_value")).withColumn(
        "var_sent", F.col("sent_avg") - F.col("prec_value")
    )


def drop_warmup(change: DataFrame, col: str = "var_sent") -> DataFrame:
    """Remove the first day of the series, which has no previous day."""
    return change.filter(F.col(col).isNotNull())


def join_sentiment_price(change: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner join on date; a date with two bars gives two rows. Prices are one row per day and broadcast."""
    bars = log_return(prices).filter(F.col("date").isNotNull())
    return change.join(bars, "date").select(
        "date", "sent_avg", "prec_value", "var_sent", "open", "close", "var_price"
    )


def lagged_pairs(change: DataFrame, prices: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """``var_sent`` of date d paired with ``var_price`` of every bar dated d + lag, for each lag."""
    shifted = drop_warmup(change).select(
        "date", "var_sent", F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag")
    ).withColumn("target", F.date_add(F.col("date"), F.col("lag")))
    bars = log_return(prices).filter(F.col("date").isNotNull()).select(F.col("date").alias("target"), "var_price")
    return shifted.join(bars, "target").select("lag", "date", "var_sent", "var_price")
