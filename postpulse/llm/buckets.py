"""Exchange many small numbers between tasks as packed arrays.

Millions of (key, owner) entries cost far less to shuffle and sort as arrays in a
few binary values than as rows. Keys are hashes; a bucket is a range of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * _ODD2
    values = (values ^ (values >> np.uint64(27))) * _ODD
    return values ^ (values >> np.uint64(31))


def bucket_count(docs: DataFrame, bytes_each: int = 16_000_000) -> int:
    """As many buckets as keep each one small: one for so many bytes of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(4, -(-size // bytes_each))


def packed(keys: np.ndarray, records: np.ndarray, buckets: int) -> pd.DataFrame:
    """Rows of bucket and entries: the records, dealt by their keys."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    records = records[order]
    used = np.flatnonzero(np.diff(ends, prepend=0))
    return pd.DataFrame({"bucket": used, "entries": [_columns(records[(ends[b - 1] if b else 0) : ends[b]]) for b in used]})


def _columns(records: np.ndarray) -> bytes:
    """The records field by field, which compresses better than one by one."""
    return b"".join(np.ascontiguousarray(records[name]).tobytes() for name in records.dtype.names)


def _records(entries: list[bytes], dtype: np.dtype) -> np.ndarray:
    sizes = [len(e) // dtype.itemsize for e in entries]
    records, at = np.empty(sum(sizes), dtype), 0
    for entry, size in zip(entries, sizes):
        offset = 0
        for name in dtype.names:
            field = dtype[name]
            values = np.frombuffer(entry, field.base, size * (field.itemsize // field.base.itemsize), offset)
            records[name][at : at + size] = values.reshape(size, *field.shape)
            offset += size * field.itemsize
        at += size
    return records


PACKED = "bucket int, entries binary"


def by_bucket(rows: DataFrame, dtype: np.dtype, work: Callable[[np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``work`` to all records of each bucket at once."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        return work(_records(list(group["entries"]), dtype))

    return rows.groupBy("bucket").applyInPandas(run, schema)
