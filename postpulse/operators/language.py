"""Language identification by counting common words of each language.

The raw text is lower-cased and split into maximal runs of Unicode letters.
Each token that is one of a language's common words scores a hit for that
language (a word listed for two languages scores for both). The language with
the most hits wins, ties go to the alphabetically lowest code, and text with
no hits (or NULL text) is 'unknown'. This is the common-word method of
Grefenstette (1995); it runs as native expressions inside whole-stage code.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.model import INLINE_ROWS, map_literal, small_table

UNKNOWN = "unknown"
# The same as \p{L}+; most letters are told by the range, and a run is never searched again.
LETTER_RUN = r"[a-z\p{L}]++"


def _language_of(text: Column, rows: list) -> Column:
    """Expression: the detected language code of ``text``, or 'unknown', by ``(lang, word)`` rows.

    The tokens and hits are bound once (as the single element of an array
    handed to ``transform``), so the regular expression runs once per row even
    where Catalyst inlines the expression into a pushed-down filter. Most tokens
    are no common words; a hash set tells them apart before the slower map is searched.
    """
    langs_by_word: dict[str, set[str]] = defaultdict(set)
    for r in rows:
        langs_by_word[r["word"]].add(r["lang"])
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return F.lit(UNKNOWN)
    words = sorted(langs_by_word)
    word_langs = map_literal(words, [sorted(langs_by_word[w]) for w in words], "array<string>")
    tokens = F.filter(F.regexp_extract_all(F.lower(text), F.lit(LETTER_RUN), 0), lambda t: t.isin(words))
    hits = F.flatten(
        F.transform(tokens, lambda t: F.coalesce(F.try_element_at(word_langs, t), F.array().cast("array<string>")))
    )

    def pick(h: Column) -> Column:
        scores = [F.struct((-_hits_of(h, lang)).alias("neg_hits"), F.lit(lang).alias("lang")) for lang in languages]
        return F.when(F.size(h) > 0, F.array_min(F.array(*scores))["lang"])

    return F.coalesce(F.get(F.transform(F.array(hits), pick), 0), F.lit(UNKNOWN))


def detect_language(
    df: DataFrame, profiles: DataFrame, text_col: str = "text", out: str = "lang", inline_limit: int = INLINE_ROWS
) -> DataFrame:
    """Add ``out`` with the detected language code of ``text_col``, or 'unknown'.

    Word lists of up to ``inline_limit`` rows are inlined into the plan; larger
    ones are joined (``languages_by_join``), with the same result.
    """
    words = small_table(profiles.select("lang", "word").distinct(), inline_limit)
    if words is None:
        return languages_by_join(df, profiles, text_col, out)
    return df.withColumn(out, _language_of(F.col(text_col), words))


def languages_by_join(df: DataFrame, profiles: DataFrame, text_col: str = "text", out: str = "lang") -> DataFrame:
    """Language detection for word lists too large to inline: a join on words.

    The language depends only on the text, so the work runs once per distinct
    text (the distinct combines map-side, so a text repeated by a third of the
    rows costs one row after the partial aggregate). Each token occurrence is
    joined to the languages that list it, hits are counted per (text,
    language), and the winner is the language with the most hits, ties to the
    lowest code. The result joins back to every row on the text; rows without a
    hit, and NULL text, get 'unknown'.
    """
    texts = df.select(F.col(text_col).alias("__text")).filter(F.col("__text").isNotNull()).distinct()
    tokens = texts.select("__text", F.explode(F.regexp_extract_all(F.lower("__text"), F.lit(LETTER_RUN), 0)).alias("word"))
    words = profiles.select("lang", "word").dropDuplicates(["lang", "word"])
    hits = tokens.join(words, "word").groupBy("__text", "lang").agg(F.count(F.lit(1)).alias("hits"))
    best = hits.groupBy("__text").agg(F.min(F.struct((-F.col("hits")).alias("neg_hits"), F.col("lang"))).alias("__best"))
    best = best.select(F.col("__text").alias("__bt"), F.col("__best.lang").alias("__lang"))
    joined = df.join(best, df[text_col] == best["__bt"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__lang"), F.lit(UNKNOWN))).drop("__bt", "__lang")


def _hits_of(hits, lang: str):
    return F.size(F.filter(hits, lambda h: h == F.lit(lang)))


def keep_language(
    df: DataFrame, profiles: DataFrame, lang: str = "en", text_col: str = "text", inline_limit: int = INLINE_ROWS
) -> DataFrame:
    """Keep rows whose text is detected as ``lang``; adds ``lang`` as a constant column.

    Detection runs once per row, inside the filter, instead of once in a
    projection and again in the pushed-down filter. Word lists above
    ``inline_limit`` rows are joined instead of inlined.
    """
    words = small_table(profiles.select("lang", "word").distinct(), inline_limit)
    if words is not None:
        return df.filter(_language_of(F.col(text_col), words) == F.lit(lang)).withColumn("lang", F.lit(lang))
    tagged = languages_by_join(df, profiles, text_col, "__detected")
    return tagged.filter(F.col("__detected") == F.lit(lang)).drop("__detected").withColumn("lang", F.lit(lang))


def language_counts(tagged: DataFrame, col: str = "lang") -> DataFrame:
    """Rows per language, largest first (ties by code)."""
    return tagged.groupBy(col).agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), col)
