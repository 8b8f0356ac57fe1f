"""Daily and monthly sentiment series built from labelled posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from postpulse.session import materialize

LABEL_COLUMNS = [("negative", NEGATIVE), ("positive", POSITIVE), ("neutral", NEUTRAL)]


def _label_count(label: int) -> Column:
    return F.count_if(F.col("sentiment_label") == F.lit(label)).cast("bigint")


def dated(labelled: DataFrame) -> DataFrame:
    """Daily operators leave out posts without a date."""
    return labelled.filter(F.col("date").isNotNull())


def daily_sentiment_counts(labelled: DataFrame) -> DataFrame:
    """Posts per (date, label), long form; absent pairs have no row."""
    return dated(labelled).groupBy("date", "sentiment_label").agg(F.count(F.lit(1)).alias("count"))


def daily_sentiment_trend(labelled: DataFrame) -> DataFrame:
    """One row per date with posts and one count column per label (0 when absent).

    A single hash aggregate with conditional counts; partial aggregation runs
    before the shuffle on date, so a busy day costs no more than a quiet one.
    """
    return dated(labelled).groupBy("date").agg(*[_label_count(v).alias(n) for n, v in LABEL_COLUMNS])


def _long(trend: DataFrame) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(v).alias("sentiment_label"), F.col(n).alias("count")) for n, v in LABEL_COLUMNS]))
    return trend.select("date", stacked.alias("s")).select("date", "s.sentiment_label", "s.count")


def peak_counts(trend: DataFrame) -> DataFrame:
    """Largest daily count of each label (0 if it never occurs); no rows without dated posts."""
    return _long(trend).groupBy("sentiment_label").agg(F.max("count").alias("peak"))


def peak_days(trend: DataFrame) -> DataFrame:
    """Every date on which a label reaches its peak; ties kept.

    The peaks (three numbers) are joined back by broadcast rather than through
    a window, which would sort every date of a label in one task.
    """
    long = _long(trend)
    peaks = peak_counts(trend)
    return (
        long.join(F.broadcast(peaks), "sentiment_label")
        .filter(F.col("count") == F.col("peak"))
        .select("sentiment_label", "date", "count")
    )


def monthly_sentiment_share(labelled: DataFrame) -> DataFrame:
    monthly = dated(labelled).groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("posts"), *[_label_count(v).alias(n) for n, v in LABEL_COLUMNS]
    )
    return monthly.select(
        "month", "posts", "negative", "positive", "neutral",
        (F.col("positive") / F.col("posts")).alias("positive_share"),
        (F.col("negative") / F.col("posts")).alias("negative_share"),
    )


def rolling_sentiment_week(trend: DataFrame) -> DataFrame:
    """Trailing seven calendar days ``[d - 6, d]`` of label counts for each date with posts.

    Each day's counts are spread to the seven dates whose window contains it
    and summed per target date: an aggregate keyed by date, so no window sorts
    the whole series in one task.
    """
    spread = trend.select(
        F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), 6))).alias("target"),
        *[F.col(n) for n, _ in LABEL_COLUMNS],
    )
    sums = spread.groupBy("target").agg(*[F.sum(n).alias(f"{n}_7d") for n, _ in LABEL_COLUMNS])
    out = trend.select("date").join(sums, F.col("date") == F.col("target")).drop("target")
    posts_7d = F.col("negative_7d") + F.col("positive_7d") + F.col("neutral_7d")
    return out.select(
        "date", "negative_7d", "positive_7d", "neutral_7d", posts_7d.alias("posts_7d"),
        (F.col("positive_7d") / posts_7d).alias("positive_share_7d"),
    )


def trend_vintages(copies: DataFrame, ages: tuple[int, ...] = (0, 1, 2, 7, 30)) -> DataFrame:
    """Each day's label counts as they were known some days later.

    ``copies`` holds all labelled copies of the posts, with ``replaced_at``: when the next copy of the same post
    arrived, or null. A copy counts from its arrival until it is replaced. A date without posts at an age has no row.
    """
    cut = (F.unix_date("date") + F.col("age_days") + 1).cast("bigint") * 86_400
    aged = dated(copies).withColumn("age_days", F.explode(F.array(*[F.lit(a) for a in ages])))
    known = aged.where((F.unix_seconds("ingested_at") < cut) & (F.col("replaced_at").isNull() | (F.unix_seconds("replaced_at") >= cut)))
    return known.groupBy("date", "age_days").agg(*[_label_count(v).alias(n) for n, v in LABEL_COLUMNS])


def opinion_shift_sources(labelled: DataFrame) -> DataFrame:
    """Split each month's change of the mean sentiment by who caused it.

    Authors of both months changed their minds or how much they post; others came or left. The four parts sum to the
    change. Posts without an author or a date are left out, and so are months whose preceding month has no posts.
    """
    score = F.when(F.col("sentiment_label") == POSITIVE, 1).when(F.col("sentiment_label") == NEGATIVE, -1).otherwise(0)
    rows = dated(labelled).where("author IS NOT NULL").select(F.trunc("date", "month").alias("month"), "author", score.alias("score"))
    authors = materialize(rows.groupBy("month", "author").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")))
    months = authors.groupBy("month").agg(F.sum("n").alias("posts"), (F.sum("total") / F.sum("n")).alias("mean"))
    before = months.select(F.add_months("month", 1).alias("month"), F.col("posts").alias("posts0"), F.col("mean").alias("mean0"))
    now, none = [F.col("n"), F.col("total")], [F.lit(0).cast("bigint")] * 2
    both = authors.select("month", "author", *now, *none).toDF("month", "author", "n1", "total1", "n0", "total0").union(
        authors.select(F.add_months("month", 1), "author", *none, *now)
    ).groupBy("month", "author").agg(*[F.sum(c).alias(c) for c in ("n1", "total1", "n0", "total0")])
    shares = both.join(months.join(before, "month"), "month").select(
        "month", "mean", "mean0", (F.col("n1") / F.col("posts")).alias("w1"), (F.col("n0") / F.col("posts0")).alias("w0"),
        F.when(F.col("n1") > 0, F.col("total1") / F.col("n1")).alias("s1"), F.when(F.col("n0") > 0, F.col("total0") / F.col("n0")).alias("s0"),
    )

    def part(of: str, value: str) -> Column:
        return F.sum(F.when(F.expr(of), F.expr(value)).otherwise(0.0))

    stays = "s0 IS NOT NULL AND s1 IS NOT NULL"
    return shares.groupBy("month").agg(
        (F.first("mean") - F.first("mean0")).alias("change"),
        part(stays, "(w0 + w1) / 2 * (s1 - s0)").alias("changed_minds"),
        part(stays, "(w1 - w0) * ((s0 + s1) / 2 - mean0)").alias("changed_activity"),
        part("s0 IS NULL", "w1 * (s1 - mean0)").alias("newcomers"),
        part("s1 IS NULL", "w0 * (mean0 - s0)").alias("leavers"),
        F.count_if(F.expr(stays)).alias("staying_authors"),
    )
