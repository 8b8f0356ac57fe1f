"""Compare the engagement of negative and positive posts by ranks, overall and within authors.

All comparisons of a negative with a positive post follow from how often each
value occurs (the Mann-Whitney statistic), so no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.engagement import BOX_METRICS
from postpulse.operators.sentiment import NEGATIVE, POSITIVE
from postpulse.session import materialize

#: Values whose running totals are summed in one window: two to this power.
RANGE_BITS = 10


def value_counts(labelled: DataFrame, metrics: Sequence[str] = BOX_METRICS) -> DataFrame:
    """Posts of each class per metric, author and value: ``negative`` and ``positive``; NULL values are left out."""
    classes = labelled.where(F.col("sentiment_label").isin(NEGATIVE, POSITIVE))
    values = classes.unpivot(["author", "sentiment_label"], list(metrics), "metric", "value").where("value IS NOT NULL")
    return values.groupBy("metric", "author", "value").agg(*[
        F.count_if(F.col("sentiment_label") == label).alias(name) for name, label in (("negative", NEGATIVE), ("positive", POSITIVE))
    ])


def compared_pairs(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: posts of each class, and the pairs in which the negative post is ``higher`` or ``equal``.

    ``counts`` has one row per key and value. The positive posts below a value
    are those in lower ranges of values and those before it in its own range, so
    no window holds all values of a key.
    """
    ranged = counts.withColumn("range", F.shiftright("value", RANGE_BITS))
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    lower = ranged.groupBy(*keys, "range").agg(F.sum("positive").alias("positive")).select(
        *keys, "range", F.coalesce(F.sum("positive").over(before), F.lit(0)).alias("lower")
    )
    within = Window.partitionBy(*keys, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("near", F.coalesce(F.sum("positive").over(within), F.lit(0)))
    negative = F.col("negative").cast("double")
    return ranged.join(lower, [*keys, "range"]).groupBy(*keys).agg(
        F.sum("negative").alias("n_negative"), F.sum("positive").alias("n_positive"),
        F.sum(negative * (F.col("lower") + F.col("near"))).alias("higher"), F.sum(negative * F.col("positive")).alias("equal"),
    )


def engagement_class_test(labelled: DataFrame, metrics: Sequence[str] = BOX_METRICS) -> DataFrame:
    """One row per metric: how often a negative post draws more than a positive one, and a test within authors.

    Posts of one author are alike, so the test takes one difference per author who
    wrote both kinds: the pairs of their posts in which the negative one is larger
    minus those in which it is smaller, as a share of all. ``z`` is the sum of these
    differences over the root of the sum of their squares.
    """
    counts = materialize(value_counts(labelled, metrics))
    merged = counts.groupBy("metric", "value").agg(F.sum("negative").alias("negative"), F.sum("positive").alias("positive"))
    pairs = F.col("n_negative").cast("double") * F.col("n_positive")
    overall = compared_pairs(merged, ["metric"]).select(
        "metric", "n_negative", "n_positive",
        F.when(pairs > 0, (F.col("higher") + F.col("equal") / 2) / pairs).alias("prob_negative_higher"),
    )
    known = counts.where("author IS NOT NULL")
    both = known.groupBy("metric", "author").agg(F.sum("negative").alias("n"), F.sum("positive").alias("p")).where("n > 0 AND p > 0")
    within = compared_pairs(known.join(both.select("metric", "author"), ["metric", "author"], "left_semi"), ["metric", "author"])
    difference = within.select("metric", ((2 * F.col("higher") + F.col("equal") - pairs) / pairs).alias("d"))
    tested = difference.groupBy("metric").agg(
        F.count(F.lit(1)).alias("authors"), F.avg("d").alias("author_difference"),
        F.when(F.sum(F.col("d") * F.col("d")) > 0, F.sum("d") / F.sqrt(F.sum(F.col("d") * F.col("d")))).alias("z"),
    )
    rows = counts.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    found = F.broadcast(rows).join(overall, "metric", "left").join(tested, "metric", "left")
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_negative", "n_positive", "authors")]
    return found.select("metric", *zero[:2], "prob_negative_higher", zero[2], "author_difference", "z")
