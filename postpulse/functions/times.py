"""Parsing of the post time text into UTC instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}\z"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z\z"
DMY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"
EPOCH_PATTERN = r"^[0-9]+\z"
# The last second of the year 9999; larger numbers are no post times.
LAST_SECOND = 253_402_300_799


def post_time_format(posted_at: Column) -> Column:
    """'offset', 'iso', 'dmy', 'epoch' or 'invalid' (empty, NULL or unknown, or not a real instant)."""
    return (
        F.when(posted_at.rlike(OFFSET_PATTERN) & F.try_to_timestamp(posted_at, F.lit("yyyy-MM-dd HH:mm:ssx")).isNotNull(), "offset")
        .when(posted_at.rlike(ISO_PATTERN) & F.try_to_timestamp(posted_at, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")).isNotNull(), "iso")
        .when(posted_at.rlike(DMY_PATTERN) & F.try_to_timestamp(F.concat(posted_at, F.lit(" +00")), F.lit("dd/MM/yyyy HH:mm x")).isNotNull(), "dmy")
        .when(posted_at.rlike(EPOCH_PATTERN) & (posted_at.try_cast("bigint") <= LAST_SECOND), "epoch")
        .otherwise("invalid")
    )


def posted_utc(posted_at: Column, fmt: Column) -> Column:
    """The UTC instant of a post time text, given its format from ``post_time_format``."""
    return (
        F.when(fmt == "offset", F.try_to_timestamp(posted_at, F.lit("yyyy-MM-dd HH:mm:ssx")))
        .when(fmt == "iso", F.try_to_timestamp(posted_at, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")))
        .when(fmt == "dmy", F.try_to_timestamp(F.concat(posted_at, F.lit(" +00")), F.lit("dd/MM/yyyy HH:mm x")))
        .when(fmt == "epoch", F.timestamp_seconds(posted_at.try_cast("bigint")))
    )


def delay_seconds(ingested_at: Column, posted: Column) -> Column:
    """Whole seconds from the post time to the crawl, rounded down."""
    micros = F.unix_micros(ingested_at) - F.unix_micros(posted)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
