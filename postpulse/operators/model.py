"""Model tables (sentiment lexicon, language word lists) looked up by every token of a text.

A small table is embedded in the plan as a map literal, so tasks look words up
in memory without a join or shuffle. A larger one is joined with the tokens of
the distinct texts. Both give the same result; the bound only says from where on
a join is the faster way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows up to which a model table is embedded: maps are searched entry by entry.
INLINE_ROWS = 2_000


def small_table(df: DataFrame, limit: int = INLINE_ROWS) -> list | None:
    """The rows of a table of at most ``limit`` rows, else None; reads at most ``limit + 1``."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def map_literal(keys: list, values: list, value_type: str) -> Column:
    """A constant ``map<string, value_type>`` built from two Python lists."""
    if not keys:
        return F.create_map().cast(f"map<string,{value_type}>")
    return F.map_from_arrays(
        F.lit(list(keys)).cast("array<string>"), F.lit(list(values)).cast(f"array<{value_type}>")
    )
