"""Stored tables keyed by post id that take batches of changes.

Rows lie in partitions of consecutive ids. Post ids grow with time, so a batch
of new posts touches the latest partitions and those of the older posts it
re-crawled; the others are neither read nor written. The width of the ranges is
chosen when a table gets its first batch and kept beside it, so partitions hold
a similar number of rows whether a day brings thousands of posts or billions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANGE = "id_range"
ROWS_PER_RANGE = 5_000_000
# Ids count milliseconds above their lowest 22 bits; no range is narrower than one day of them.
NARROWEST_RANGE = 86_400_000 << 22


def exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def range_of_id(spark: SparkSession, batch: DataFrame, table: str, rows_per_range: int = ROWS_PER_RANGE) -> Column:
    """Expression: the partition of an id in ``table``; the first batch decides how wide ranges are."""
    layout = f"{table.rstrip('/')}-ranges"
    if not exists(spark, f"{layout}/_SUCCESS"):
        rows, ends = batch.agg(F.count("id"), F.percentile_approx("id", [0.01, 0.99])).first()
        if not rows:
            return F.lit(-1).cast("bigint")
        width = max(int((ends[1] - ends[0]) / max(1.0, rows / rows_per_range)), NARROWEST_RANGE)
        spark.range(1).select(F.lit(width).cast("bigint").alias("width")).write.mode("overwrite").parquet(layout)
    width = spark.read.parquet(layout).first()["width"]
    return F.coalesce(F.floor(F.col("id") / F.lit(width)), F.lit(-1)).cast("bigint")


def partitions_in(rows: DataFrame, col: str = RANGE) -> list:
    """The values of a partition column: at most one for each partition of the table."""
    return [r[0] for r in rows.select(col).distinct().collect()]


def read_partitions(spark: SparkSession, table: str, values: list, col: str = RANGE) -> DataFrame | None:
    """The stored rows of some partitions, read without listing the others; None if none of them is stored."""
    found = [path for value in values if exists(spark, path := f"{table}/{col}={value}")]
    return spark.read.option("basePath", table).parquet(*found) if found else None


def replace_partitions(rows: DataFrame, table: str, values: list | None = None, col: str = RANGE) -> None:
    """Let ``rows`` take the place of the partitions they lie in, and empty those of ``values`` without new rows.

    ``rows`` may be read from the partitions that they replace: these go last.
    """
    left = set(values) - set(partitions_in(rows, col)) if values else ()
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(col).parquet(table))
    for value in left:
        if exists(rows.sparkSession, f"{table}/{col}={value}"):
            rows.drop(col).limit(0).write.mode("overwrite").parquet(f"{table}/{col}={value}")
