"""Lasting deletion of posts: notices remove a post from every stored table and keep later crawls of it out.

A store is a folder with the tables ``current`` (latest crawl of every post),
``labelled``, ``trend`` (daily sentiment) and ``deleted`` (ids that a notice
named). The notice is stored first and the tables follow, so a deletion that was
interrupted is completed by giving the notice again, or by the next one. Only the
partitions that hold a notified id are read and rewritten. One job at a time may
change a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.plans import incremental as inc
from postpulse.plans.store import RANGE, exists, partitions_in, range_of_id, read_partitions, replace_partitions
from postpulse.session import materialize

# Ids that are sent to all tasks at once when posts are removed.
IDS_AT_ONCE = 1_000_000


def _deleted(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame | None:
    """The stored notices in the id ranges that ``rows`` touch, or None."""
    table = f"{store}/deleted"
    if not exists(spark, table):
        return None
    ranges = partitions_in(rows.select(range_of_id(spark, rows, table).alias(RANGE)))
    found = read_partitions(spark, table, ranges)
    return None if found is None else found.select("id")


def merge_posts(spark: SparkSession, batch: DataFrame, profiles: DataFrame, lexicon: DataFrame, store: str) -> None:
    """Merge crawled rows into all tables of the store, without the posts that were deleted."""
    deleted = _deleted(spark, batch, store)
    inc.merge_recrawls(spark, batch, f"{store}/current", deleted)
    inc.merge_labelled(spark, batch, profiles, lexicon, f"{store}/labelled", trend=f"{store}/trend", deleted=deleted)


def delete_posts(spark: SparkSession, notices: DataFrame, store: str) -> None:
    """Remove the posts that ``notices`` (column id) name, and correct the daily trend.

    Ids that no table holds are kept too, as the post may be crawled later. A
    notice given twice changes nothing.
    """
    ids = materialize(notices.select(F.col("id").cast("bigint").alias("id")).where("id IS NOT NULL").distinct())
    table = f"{store}/deleted"
    id_range = range_of_id(spark, ids, table)
    ranges = partitions_in(ids.select(id_range.alias(RANGE)))
    known = read_partitions(spark, table, ranges)
    merged = ids if known is None else ids.union(known.select("id")).distinct()
    replace_partitions(materialize(merged.withColumn(RANGE, id_range)), table, ranges)
    _remove(spark, ids, f"{store}/current/state", f"{store}/current")
    _remove(spark, ids, f"{store}/labelled", f"{store}/labelled", trend=f"{store}/trend")


def _remove(spark: SparkSession, ids: DataFrame, table: str, layout: str, trend: str | None = None) -> None:
    """Rewrite the partitions of ``table`` that hold one of ``ids``, without these rows.

    Posts are not shuffled: the ids of a few ranges at a time, at most ``IDS_AT_ONCE``, are sent to all tasks.
    """
    if exists(spark, table):
        ranged = ids.withColumn(RANGE, range_of_id(spark, ids, layout))
        for ranges, few in _groups(ranged.groupBy(RANGE).count().orderBy(RANGE).collect()):
            stored = read_partitions(spark, table, ranges)
            if stored is None:
                continue
            named = ranged.where(F.col(RANGE).isin(ranges)).select("id")
            named = F.broadcast(named) if few else named
            gone = materialize(stored.select("id", RANGE, *(["date"] if trend else [])).join(named, "id", "left_semi"))
            held = partitions_in(gone)
            if held:
                if trend is not None:
                    inc.note_dates(gone, trend)
                left = stored.where(F.col(RANGE).isin(held)).join(named, "id", "left_anti").select(*stored.columns)
                replace_partitions(left, table)
                _empty_partitions(spark, named, table, held)
    if trend is not None and exists(spark, f"{trend}-touched"):
        inc.recount_trend(spark, table, trend)


def _groups(counts: list) -> list[tuple[list, bool]]:
    """Ranges in groups of at most ``IDS_AT_ONCE`` ids, and whether a group keeps to it (a single range may not)."""
    groups, size = [], 0
    for r in counts:
        if not groups or size + r["count"] > IDS_AT_ONCE:
            groups.append([[], True])
            size = 0
        size += r["count"]
        groups[-1][0].append(r[RANGE])
        groups[-1][1] = size <= IDS_AT_ONCE
    return groups


def _empty_partitions(spark: SparkSession, named: DataFrame, table: str, held: list) -> None:
    """Empty the partitions that lost all their rows: nothing was written in their place."""
    rows = read_partitions(spark, table, held)
    kept = partitions_in(rows.select("id", RANGE).join(named, "id", "left_anti"))
    for value in set(held) - set(kept):
        rows.drop(RANGE).limit(0).write.mode("overwrite").parquet(f"{table}/{RANGE}={value}")
