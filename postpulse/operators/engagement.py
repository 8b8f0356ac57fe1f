"""Engagement of positive and negative posts: summaries, quantiles, box plots and densities.

Quantiles are linear interpolations at position (n - 1) p of the ascending
values (type 7 of Hyndman and Fan, 1996). Posts are first counted per value,
over all tasks; Spark's exact ``percentile`` then weighs each distinct value by
its count. Box-plot fences follow Tukey (1977); densities are Gaussian kernel
estimates with Scott's rule (1992) scaled by 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.sentiment import NEGATIVE, POSITIVE
from postpulse.session import materialize

METRICS = ("likes", "replies", "retweets")
BOX_METRICS = ("likes", "replies")
PROBS = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
CLASSES = (NEGATIVE, POSITIVE)
GRID_POINTS = 200


def combine_classes(labelled: DataFrame) -> DataFrame:
    """Positive and negative posts in one set (a post has one label, so nothing repeats)."""
    return labelled.filter(F.col("sentiment_label").isin(*CLASSES)).select(
        "id", "sentiment_label", "likes", "replies", "retweets"
    )


def metric_values(classes: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Long form ``(id, sentiment_label, metric, value)``, NULL values kept."""
    return classes.unpivot(["id", "sentiment_label"], list(metrics), "metric", "value")


def value_counts(classes: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Posts per class, metric and non-NULL value, stored as the statistics read them several times."""
    values = metric_values(classes, metrics).filter(F.col("value").isNotNull())
    return materialize(values.groupBy("sentiment_label", "metric", "value").agg(F.count(F.lit(1)).alias("posts")))


def engaged_posts(classes: DataFrame, metrics: Sequence[str] = BOX_METRICS) -> DataFrame:
    """One row per post and metric whose value is greater than 0."""
    return metric_values(classes, metrics).filter(F.col("value") > 0)


def _class_metric_grid(classes: DataFrame, metrics: Sequence[str]) -> DataFrame:
    spark = classes.sparkSession
    return spark.createDataFrame(
        [(c, m) for c in CLASSES for m in metrics], "sentiment_label int, metric string"
    )


def engagement_report(classes: DataFrame, metrics: Sequence[str] = METRICS, probs: Sequence[float] = PROBS) -> DataFrame:
    """count, mean, std, min, max and quantiles per class, metric; long form ``stat, value``."""
    counts, group = value_counts(classes, metrics), ["sentiment_label", "metric"]
    posts, value = F.col("posts"), F.col("value").cast("double")
    means = counts.groupBy(*group).agg((F.sum(posts * value) / F.sum(posts)).alias("mean"))
    spread = F.sum(posts * (value - F.col("mean")) * (value - F.col("mean")))
    stats = counts.join(F.broadcast(means), group).groupBy(*group, "mean").agg(
        F.sum(posts).alias("count"),
        F.when(F.sum(posts) > 1, F.sqrt(spread / (F.sum(posts) - 1))).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile(value, F.array(*[F.lit(p) for p in probs]), posts).alias("q"),
    )
    full = F.broadcast(_class_metric_grid(classes, metrics)).join(stats, ["sentiment_label", "metric"], "left")
    named = [("count", F.coalesce(F.col("count"), F.lit(0)).cast("double")), ("mean", F.col("mean")),
             ("std", F.col("std")), ("min", F.col("min").cast("double")), ("max", F.col("max").cast("double"))]
    named += [(f"q{round(p * 100):02d}", F.col("q")[i]) for i, p in enumerate(probs)]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("stat"), v.cast("double").alias("value")) for n, v in named]))
    return full.select("sentiment_label", "metric", stacked.alias("s")).select("sentiment_label", "metric", "s.stat", "s.value")


def engagement_quantiles_approx(classes: DataFrame, metrics: Sequence[str] = METRICS, probs: Sequence[float] = PROBS,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy of n) from mergeable sketches; values are real data values."""
    values = metric_values(classes, metrics).filter(F.col("value").isNotNull())
    q = values.groupBy("sentiment_label", "metric").agg(
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value"))
    return q.select("sentiment_label", "metric", F.explode(pairs).alias("e")).select(
        "sentiment_label", "metric", F.col("e.p").alias("p"), F.col("e.value").cast("bigint").alias("value")
    )


def _box_fences(counts: DataFrame) -> DataFrame:
    q = counts.groupBy("metric", "sentiment_label").agg(
        F.sum("posts").alias("n"),
        F.percentile(F.col("value").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("posts")).alias("q"),
    )
    return q.select(
        "metric", "sentiment_label", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "lo_fence", F.col("q1") - 1.5 * F.col("iqr")
    ).withColumn("hi_fence", F.col("q3") + 1.5 * F.col("iqr"))


def engagement_box_stats(classes: DataFrame, metrics: Sequence[str] = BOX_METRICS) -> DataFrame:
    """Quartiles, whiskers and outlier counts per metric and class, zeros included.

    The posts are read once, to count them per value. No value lies between a
    fence and its whisker, so the outliers are exactly the values beyond the fences.
    """
    counts = value_counts(classes, metrics)
    fences = _box_fences(counts)
    v = F.col("value").cast("double")
    outside = (v < F.col("lo_fence")) | (v > F.col("hi_fence"))
    inner = (
        counts.join(F.broadcast(fences.select("metric", "sentiment_label", "lo_fence", "hi_fence")), ["metric", "sentiment_label"])
        .groupBy("metric", "sentiment_label")
        .agg(
            F.min(F.when(v >= F.col("lo_fence"), v)).alias("lo_in"),
            F.max(F.when(v <= F.col("hi_fence"), v)).alias("hi_in"),
            F.sum(F.when(outside, F.col("posts")).otherwise(0)).alias("outliers"),
        )
    )
    return fences.join(inner, ["metric", "sentiment_label"]).select(
        "metric", "sentiment_label", "n", "q1", "median", "q3",
        F.least(F.col("lo_in"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("hi_in"), F.col("q3")).alias("upper_whisker"),
        "outliers",
    )


def engagement_outliers(classes: DataFrame, metrics: Sequence[str] = BOX_METRICS) -> DataFrame:
    """The posts whose value lies strictly beyond a whisker (equivalently, a fence) of their class and metric."""
    fences = _box_fences(value_counts(classes, metrics)).select("metric", "sentiment_label", "lo_fence", "hi_fence")
    values = metric_values(classes, metrics).filter(F.col("value").isNotNull())
    v = F.col("value").cast("double")
    return (
        values.join(F.broadcast(fences), ["metric", "sentiment_label"])
        .filter((v < F.col("lo_fence")) | (v > F.col("hi_fence")))
        .select("id", "metric", "sentiment_label", "value")
    )


def engagement_density(classes: DataFrame, metrics: Sequence[str] = BOX_METRICS, bw_adjust: float = 0.5,
                       points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of log10 of the non-zero values, per metric and class, on a 200-point grid.

    Values are first reduced to counts per distinct value; the grid (points
    per group, a few hundred rows) is broadcast, so the cost follows distinct
    values times grid points and each task evaluates its own values.
    """
    values = metric_values(classes, metrics).filter(F.col("value") > 0).withColumn("z", F.log10(F.col("value").cast("double")))
    counts = values.groupBy("metric", "sentiment_label", "z").agg(F.count(F.lit(1)).alias("w"))
    per_class = values.groupBy("metric", "sentiment_label").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("z").alias("sd"),
        F.min("z").alias("zmin"),
        F.max("z").alias("zmax"),
    )
    stats = per_class.withColumn("n_metric", F.sum("n").over(Window.partitionBy("metric")))
    stats = stats.filter(F.col("sd") > 0).withColumn("h", F.lit(bw_adjust) * F.col("sd") * F.pow(F.col("n"), F.lit(-0.2)))
    lo = F.col("zmin") - 3 * F.col("h")
    hi = F.col("zmax") + 3 * F.col("h")
    grid = stats.select(
        "metric", "sentiment_label", "h", "n_metric",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), lo.alias("lo"), hi.alias("hi"),
    ).withColumn("g", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1))
    u = (F.col("g") - F.col("z")) / F.col("h")
    kernel = F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi))
    dens = (
        counts.join(F.broadcast(grid), ["metric", "sentiment_label"])
        .groupBy("metric", "sentiment_label", "point", "g", "n_metric", "h")
        .agg(F.sum(F.col("w") * kernel).alias("k"))
    )
    return dens.select(
        "metric", "sentiment_label", F.col("point").cast("int").alias("point"), F.col("g").alias("z"),
        (F.col("k") / (F.col("n_metric") * F.col("h"))).alias("density"),
    )
