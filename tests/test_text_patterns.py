"""The patterns for letters and emoji are written for speed; they must match what the plain ones match."""

from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators import language, sentiment


def test_patterns_match_every_character_as_the_plain_ones(spark):
    code = F.unhex(F.lpad(F.hex("id"), 8, "0"))
    char = F.decode(code, "UTF-32")
    rows = spark.range(1, 0x110000).where("id NOT BETWEEN 55296 AND 57343").select(F.concat(F.lit("ab"), char, F.lit("c!"), char).alias("c"))
    emoji = F.regexp_replace("c", r"[\x{200D}\x{205A}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]", "")
    found = lambda pattern: F.regexp_extract_all("c", F.lit(pattern), 0)
    assert rows.where(
        (emoji != T.strip_emoji(F.col("c"))) | (found(r"\p{L}+") != found(language.LETTER_RUN))
        | (found(r"\p{L}+|!") != found(sentiment.TOKEN))).isEmpty()
    assert rows.where(emoji != F.col("c")).count() > 1_000_000
