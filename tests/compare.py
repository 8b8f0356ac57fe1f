"""Helpers for comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

TABLES = ("posts", "prices", "lexicon", "lang_profiles", "annotations")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(records, columns, digits: int = 6):
    return collections.Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, digits)


def duck_rows(con, sql: str, columns, digits: int = 6):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, r)) for r in cur.fetchall()]
    return rows_of(recs, columns, digits)


def diff(spark_counter, duck_counter, limit: int = 5):
    only_s = list((spark_counter - duck_counter).items())[:limit]
    only_d = list((duck_counter - spark_counter).items())[:limit]
    return only_s, only_d
