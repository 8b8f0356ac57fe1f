"""Words in scripts that put no spaces between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*)"
#: Any character of these scripts lies in this range, which is quicker to look for.
FAR_CHARACTERS = r"[\x{0E00}-\x{10FFFF}]"


def spaced(text: Column) -> Column:
    """``text`` with spaces around each character of a script that has none, so that it counts as a word."""
    return F.when(text.rlike(FAR_CHARACTERS), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
