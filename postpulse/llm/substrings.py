"""Remove long passages that occur earlier in the corpus, byte for byte.

Texts are parsed into phrases where a rolling hash triggers: a phrase holds the
neighbouring positions whose next 100 bytes have their smallest 32-byte hash at the
same place. Equal 100-byte strings have equal triggers, wherever they stand, so only
phrases with a repeated trigger matter. A phrase that equals an earlier one is removed as a whole.
Where phrases with the same trigger differ, the 100-byte strings that start in the
first occurrence of each are put in order, and all but the earliest of equal ones
removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.buckets import PACKED, bucket_count, by_bucket, mixed, packed
from postpulse.llm.tables import checked_broadcast, documents, map_texts, stored

LENGTH = 100
TRIGGER = 32
SLAB_BYTES = 8_000_000
PHRASE = np.dtype([("trigger", "<u4"), ("content", "<u8"), ("doc", "<i8"), ("check", "<u4"), ("start", "<u4"), ("count", "<u4"), ("copy", "u1")])
STRING = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("check", "<u4"), ("start", "<u4")])
RANGES = "doc long, check long, start long, count long, open boolean"
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    value = left * np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(29)
    value += right
    value *= np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(32)
    return value


def string_hashes(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For each position: the hash of the next ``length`` bytes, and that of the next TRIGGER bytes."""
    hashes, size, trigger = _BYTE[np.frombuffer(text, np.uint8)], 1, None
    while size * 2 <= length:
        hashes, size = _joined(hashes[:-size], hashes[size:]), size * 2
        if size == TRIGGER:
            trigger = hashes
    return (_joined(hashes[: len(hashes) - (length - size)], hashes[length - size :]) if size < length else hashes), trigger


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def phrases(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Triggers, content hashes, starts and counts of positions of a text's phrases."""
    strings, triggers = string_hashes(text)
    # The low half of each hash gives way to its position, so that the first of equal triggers counts.
    placed = (triggers & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(triggers), dtype=np.uint64)
    at = _least(placed, LENGTH - TRIGGER + 1) & np.uint64(0xFFFFFFFF)
    start = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    count = np.diff(start, append=len(at))
    content = mixed(np.add.reduceat(mixed(strings), start) + count.astype(np.uint64))
    # Smallest hashes are small: mix them again, to spread them evenly over buckets.
    return mixed(triggers[at[start].astype(np.int64)]), content, start, count


def _later(records: np.ndarray, field: str) -> tuple[np.ndarray, np.ndarray]:
    """The records in order of ``field`` and place, each once, and which of them have an equal one before."""
    records = records[np.lexsort((records["start"], records["check"], records["doc"], records[field]))]
    if not len(records):
        return records, np.zeros(0, bool)
    same = np.concatenate([[False], records[field][1:] == records[field][:-1]])
    twice = same.copy()
    for name in ("doc", "check", "start"):
        twice[1:] &= records[name][1:] == records[name][:-1]
    return records[~twice], same[~twice]


def _slabs(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple]]:
    slab, size = [], 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            slab.append(row)
            size += len(row.bytes)
            if size > SLAB_BYTES:
                yield slab
                slab, size = [], 0
    if slab:
        yield slab


def _parse(buckets: int):
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for slab in _slabs(batches):
            keys, records = [], []
            for row in slab:
                trigger, content, start, count = phrases(row.bytes)
                record = np.zeros(len(start), PHRASE)
                record["trigger"], record["content"], record["start"], record["count"] = trigger & np.uint64(0xFFFFFFFF), content, start, count
                record["doc"], record["check"] = row.doc, row.check
                keys.append(trigger)
                records.append(record)
            keyed = np.empty(sum(map(len, keys)), [("key", "<u8"), *PHRASE.descr])
            for name in PHRASE.names:
                keyed[name] = np.concatenate([r[name] for r in records])
            keyed["key"] = np.concatenate(keys)
            # Copies within the slab are settled here, so that a common phrase stays small elsewhere.
            keyed, copy = _later(keyed, "content")
            keyed["copy"] = copy
            key = np.where(copy, mixed(keyed["doc"].view(np.uint64) + keyed["start"]), keyed["key"])
            record = np.empty(len(keyed), PHRASE)
            for name in PHRASE.names:
                record[name] = keyed[name]
            yield packed(key, record, buckets)

    return work


def _ranges(records: np.ndarray, still_open: bool | np.ndarray) -> pd.DataFrame:
    count = records["count"].astype(np.int64) if "count" in records.dtype.names else 1
    return pd.DataFrame({"doc": records["doc"], "check": records["check"].astype(np.int64), "start": records["start"].astype(np.int64), "count": count, "open": still_open})


def _settle_phrases(records: np.ndarray) -> pd.DataFrame:
    """Phrases that equal an earlier one, and, still open, first ones whose trigger has other phrases too."""
    settled = records[records["copy"] == 1]
    records, later = _later(records[records["copy"] == 0], "content")
    first = records[~later]
    first = first[np.argsort(first["trigger"], kind="stable")]
    same = first["trigger"][1:] == first["trigger"][:-1]
    shared = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(first) else np.zeros(0, bool)
    return pd.concat([_ranges(settled, False), _ranges(records[later], False), _ranges(first[shared], True)])


def _open_strings(buckets: int):
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for slab in _slabs(batches):
            records = []
            for row in slab:
                start, count = np.array(row.starts), np.array(row.counts)
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                record = np.empty(len(at), STRING)
                record["hash"], record["doc"], record["check"], record["start"] = string_hashes(row.bytes)[0][at], row.doc, row.check, at
                records.append(record)
            records = np.concatenate(records)
            yield packed(records["hash"], records, buckets)

    return work


def _settle_strings(records: np.ndarray) -> pd.DataFrame:
    records, later = _later(records, "hash")
    return _ranges(records[later], False)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            text = np.frombuffer(row.bytes, np.uint8)
            edges = np.zeros(len(text) + 1, np.int64)
            start = np.array(row.starts)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + np.array(row.counts) + LENGTH - 1, -1)
            removed = np.cumsum(edges[:-1]) > 0
            spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
            rows.append((row.doc_id, len(text), int(removed.sum()), spans, hashlib.sha256(text[~removed].tobytes()).hexdigest(), text[~removed].tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).astype({"doc_id": "Int64"})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before it in the same
    document; strings may overlap and never cross documents. Returns a row per
    input row: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256, kept (the remaining bytes). A null text counts as empty. Rows
    without a doc_id come last; repeated rows count as one document, and texts
    that share a doc_id are ordered by a checksum.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.crc32(text).alias("check"), text.alias("bytes"),
    )
    buckets = bucket_count(docs)
    long_rows = rows.where(F.octet_length("bytes") >= LENGTH)
    parsed = map_texts(long_rows.select("doc", "check", "bytes"), _parse(buckets), PACKED)
    ranges = stored(by_bucket(parsed, PHRASE, _settle_phrases, RANGES), "repeated_phrases")

    def with_ranges(ranges: DataFrame) -> DataFrame:
        lists = ranges.groupBy("doc", "check").agg(F.collect_list(F.struct("start", "count")).alias("ranges"))
        lists = stored(lists.select("doc", "check", F.col("ranges.start").alias("starts"), F.col("ranges.count").alias("counts")), "ranges")
        return long_rows.join(checked_broadcast(lists.select("doc", "check")), ["doc", "check"], "left_semi").join(lists, ["doc", "check"])

    strings = map_texts(with_ranges(ranges.where("open")).select("doc", "check", "bytes", "starts", "counts"), _open_strings(buckets), PACKED)
    repeated = by_bucket(strings, STRING, _settle_strings, RANGES)
    removed = stored(ranges.where("NOT open").union(repeated), "removed_ranges")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = map_texts(with_ranges(removed).select("doc_id", "bytes", "starts", "counts"), _cut, schema)
    touched = checked_broadcast(stored(removed.select("doc", "check").distinct(), "touched_documents"))
    whole = rows.join(touched, ["doc", "check"], "left_anti").select(
        "doc_id", F.octet_length("bytes").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2("bytes", 256).alias("kept_sha256"), F.col("bytes").alias("kept"),
    )
    return whole.unionByName(cut)


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a checksum of the rest."""
    return remove_repeats(documents(spark, tables_dir)).drop("kept")
