"""Readers for comma-separated exports of posts and price bars.

Fields are read as text with a header, so columns are chosen by header name
whatever their order, extra columns are ignored, and every value is then cast
to the declared type with ``try_cast``. Quoted fields may hold line breaks,
commas and doubled quotes (``multiLine``), so a file is read by one task;
callers with large exports should split them into many files or convert them
to Parquet once. An empty field reads as NULL; the text ``NA`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header name in the export -> (column name, type).
POSTS_FIELDS = {
    "id": ("id", "bigint"), "user": ("author", "string"), "timestamp": ("posted_at", "string"),
    "replies": ("replies", "bigint"), "likes": ("likes", "bigint"), "retweets": ("retweets", "bigint"),
    "text": ("text", "string"),
}
PRICES_FIELDS = {
    "Date": ("date", "date"), "Open": ("open", "double"), "High": ("high", "double"),
    "Low": ("low", "double"), "Close": ("close", "double"), "Volume": ("volume", "bigint"),
}
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def _raw(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("quote", '"')
        .option("inferSchema", False).option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )


def _field(raw: DataFrame, header: str):
    lookup = {c.lower(): c for c in raw.columns}
    name = lookup.get(header.lower())
    return F.col(f"`{name}`") if name else F.lit(None).cast("string")


def read_posts_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(posts, quarantine)``: typed posts, and records whose number fields are not whole numbers, as they were read."""
    raw = _raw(spark, path)
    cols, bad = [], F.lit(False)
    for header, (name, kind) in POSTS_FIELDS.items():
        value = _field(raw, header)
        if kind == "bigint":
            cols.append(F.when(value.rlike(_WHOLE_NUMBER), value.try_cast("bigint")).alias(name))
            bad = bad | (value.isNotNull() & ~F.coalesce(value.rlike(_WHOLE_NUMBER) & value.try_cast("bigint").isNotNull(), F.lit(False)))
        else:
            cols.append(value.alias(name))
    quarantine = raw.filter(bad).select(*[_field(raw, header).alias(name) for header, (name, _) in POSTS_FIELDS.items()])
    return raw.select(*cols), quarantine


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed daily bars; an invalid date or a non-numeric price reads as NULL."""
    raw = _raw(spark, path)
    cols = []
    for header, (name, kind) in PRICES_FIELDS.items():
        value = _field(raw, header)
        if kind == "date":
            cols.append(F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(value, "yyyy-MM-dd")).alias(name))
        elif kind == "bigint":
            cols.append(F.when(value.rlike(_WHOLE_NUMBER), value.try_cast("bigint")).alias(name))
        else:
            cols.append(value.try_cast("double").alias(name))
    return raw.select(*cols)


def write_table(df: DataFrame, path: str) -> None:
    """Store a typed table as Parquet, replacing an earlier copy."""
    df.write.mode("overwrite").parquet(path)
