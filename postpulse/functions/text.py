"""Text cleaning and date expressions, as native Spark regular expressions.

White space (WS) is U+0009-U+000D, U+001C-U+001F, U+0085 and every Unicode
separator (category Z). ``\\s`` and ``\\w`` are avoided on purpose: their
meaning differs between regex engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space class body, shared by the URL and special-character patterns.
WS = r"\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}"
# Emoji code points: U+200D, U+205A, U+231A, U+23CF, U+23E9 and everything from U+24C2 up.
# The range in front rules out most characters at once.
EMOJI_PATTERN = r"[\x{200D}-\x{10FFFF}&&[\x{200D}\x{205A}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]]"
# A web address: http://, https:// or www. up to the next white space (case-sensitive).
URL_PATTERN = r"(?:https?://|www\.)[^" + WS + r"]*"
# Anything that is not a letter, a number, '_', white space or one of . , ? !
SPECIAL_PATTERN = r"[^\p{L}\p{N}_" + WS + r".,?!]"
# A date written as yyyy-mm-dd at the start, followed by the end, a space or 'T'.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|\z)"


def strip_emoji(text: Column) -> Column:
    return F.regexp_replace(text, EMOJI_PATTERN, "")


def strip_urls(text: Column) -> Column:
    return F.regexp_replace(text, URL_PATTERN, "")


def strip_special(text: Column) -> Column:
    return F.regexp_replace(text, SPECIAL_PATTERN, "")


def clean_text(text: Column) -> Column:
    """Emoji, then URLs, then special characters; no trimming or case folding."""
    return strip_special(strip_urls(strip_emoji(text)))


def is_repost(text: Column, prefix: str = "RT") -> Column:
    """Case-sensitive prefix test on the untrimmed text, with no word boundary."""
    return text.startswith(prefix)


def is_blank(text: Column) -> Column:
    """True for an empty text or one made only of white space (WS)."""
    return text.rlike("^[" + WS + "]*\\z")


def trim_white_space(text: Column) -> Column:
    """The text without white space (WS) at either end."""
    return F.regexp_replace(text, "^[" + WS + "]+|[" + WS + "]+\\z", "")


def calendar_date(posted_at: Column) -> Column:
    """The date as written at the start of the time text, or NULL; never raises.

    The clock and any offset are ignored, so a local time gives its local date.
    """
    return F.when(
        posted_at.rlike(DATE_PREFIX_PATTERN),
        F.try_to_date(F.substring(posted_at, 1, 10), "yyyy-MM-dd"),
    )
