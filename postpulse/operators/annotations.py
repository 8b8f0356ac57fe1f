"""Human annotations: agreement between annotators and confusion matrices of the automatic labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import trim_white_space

CATEGORIES = (-1, 0, 1)


def human_code(col: str = "sentiment"):
    """Human sentiment (-1, 0, 1) as the project's codes (0 negative, 2 neutral, 1 positive)."""
    c = F.col(col)
    return F.when(c == -1, F.lit(0)).when(c == 0, F.lit(2)).when(c == 1, F.lit(1))


def annotator_agreement(annotations: DataFrame) -> DataFrame:
    """Raw agreement and Fleiss' kappa over posts with exactly two non-NULL sentiment ratings."""
    rated = annotations.filter(F.col("sentiment").isNotNull())
    items = rated.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("k"), F.min("sentiment").alias("a"), F.max("sentiment").alias("b"),
        *[F.count_if(F.col("sentiment") == F.lit(j)).alias(f"c{j + 1}") for j in CATEGORIES],
    ).filter(F.col("k") == 2)
    totals = items.agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("a") == F.col("b")).alias("agree"),
        *[F.sum(f"c{j + 1}").alias(f"n{j + 1}") for j in CATEGORIES],
    )
    ratings = 2 * F.col("items")
    pe = sum((F.col(f"n{j + 1}") / ratings) * (F.col(f"n{j + 1}") / ratings) for j in CATEGORIES)
    p = F.col("agree") / F.col("items")
    return totals.select(
        F.col("items").cast("bigint").alias("items"),
        F.when(F.col("items") > 0, p).alias("agreement"),
        F.when((F.col("items") > 0) & (pe != 1), (p - pe) / (1 - pe)).alias("kappa"),
    )


def label_accuracy(labelled: DataFrame, annotations: DataFrame) -> DataFrame:
    """Counts of (human code, predicted code) over annotation rows of labelled posts."""
    rated = annotations.filter(F.col("sentiment").isNotNull()).select(F.col("post_id").alias("id"), human_code().alias("human"))
    pairs = rated.join(labelled.select("id", F.col("sentiment_label").alias("predicted")), "id")
    return pairs.groupBy("human", "predicted").agg(F.count(F.lit(1)).alias("count"))


def language_accuracy(tagged_posts: DataFrame, annotations: DataFrame) -> DataFrame:
    """Counts of (annotated language, detected language) over annotation rows and distinct posts rows."""
    rated = annotations.filter(F.col("lang").isNotNull()).select(
        F.col("post_id").alias("id"), F.lower(trim_white_space(F.col("lang"))).alias("annotated")
    )
    distinct_rows = tagged_posts.dropDuplicates()
    pairs = rated.join(distinct_rows.select("id", F.col("lang").alias("detected")), "id")
    return pairs.groupBy("annotated", "detected").agg(F.count(F.lit(1)).alias("count"))
