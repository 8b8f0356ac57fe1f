"""Shared steps of the document operators: stored intermediates and gapless row numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import run_folder

#: Keys of a few bytes each that may be sent to every executor; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
TEXTS_AT_ONCE = 1000


def documents(spark, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The stored copy cuts the lineage: what led to it runs once, survives lost
    executors, and both sides of a later join are shuffled by that join, so
    Spark can split the partitions of a hot key.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` for rows that hold whole texts: fewer of them at a time, to bound the tasks' memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))
    return df.mapInPandas(work, schema)


def checked_broadcast(keys: DataFrame) -> DataFrame:
    """A stored table of keys, marked for broadcast if it is small enough; else Spark chooses the join."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``."""
    ids = stored(ids.select("doc_id").distinct(), "kept_ids")
    return docs.join(checked_broadcast(ids), "doc_id", "left_semi").select(*docs.columns)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``; rows without a doc_id stay."""
    ids = stored(ids.select("doc_id").distinct(), "dropped_ids")
    return docs.join(checked_broadcast(ids), "doc_id", "left_anti").select(*docs.columns)


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document is in the fold that models do not learn from."""
    key = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % folds == fold


def numbered(df: DataFrame, group: str, order: list[str], out: str, slices: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    ``df`` must be a stored table, as it is read twice. Rows of a group are
    dealt into ``slices`` by a hash of the ``order`` columns; each slice is
    sorted on its own and starts where the slices before it end, so no group,
    however large, is sorted in one task. ``group`` must not be null.
    """
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    return (
        dealt.withColumn("_place", place).join(starts, [group, "_slice"])
        .withColumn(out, F.col("_start") + F.col("_place") - 1)
        .select(*df.columns, out)
    )
