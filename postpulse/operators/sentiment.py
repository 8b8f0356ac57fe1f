"""Lexicon sentiment: polarity in [-1, 1] and the three-way sentiment code.

Tokens are the runs of Unicode letters and single '!' marks of the
lower-cased cleaned text. Each token with a polarity in the lexicon is one
assessment: its polarity, times the intensity of the token before it when
that is an intensifier, times 1.25 when the next token is '!', clamped to
[-1, 1], and times the negator's factor when a negator directly precedes the
word or its intensifier. The polarity of a post is the mean assessment, 0
without any. Sums are exact decimals, so words that cancel give exactly 0 in
any partitioning. This follows the averaging scheme of De Smedt and
Daelemans (2012) with a replaceable lexicon.

Sentiment codes: 1 positive, 0 negative, 2 neutral (neutral has the largest
code, as the original analysis used them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.operators.model import INLINE_ROWS, map_literal, small_table

TOKEN = r"[a-z\p{L}]++|!"
EXCLAMATION_BOOST = "1.25"
NEGATIVE, POSITIVE, NEUTRAL = 0, 1, 2
_TERM = "decimal(18,8)"
_SUM = "decimal(30,8)"


def _lexicon_maps(rows: list) -> tuple[Column, Column, Column]:
    maps = {}
    for kind in ("polarity", "intensifier", "negator"):
        chosen = sorted((r["word"], r["value"]) for r in rows if r["kind"] == kind)
        maps[kind] = map_literal([w for w, _ in chosen], [v for _, v in chosen], "decimal(4,2)")
    return maps["polarity"], maps["intensifier"], maps["negator"]


def _assessment(value: Column, boost: Column, neg: Column, next_token: Column) -> Column:
    """One sentiment word's term: polarity x intensity x '!' boost, clamped, x negation; NULL for other tokens."""
    one = F.lit(1).cast("decimal(4,2)")
    excl = F.when(next_token == F.lit("!"), F.lit(EXCLAMATION_BOOST).cast("decimal(3,2)")).otherwise(
        F.lit(1).cast("decimal(3,2)")
    )
    clamped = F.greatest(F.least(value * F.coalesce(boost, one) * excl, F.lit(1)), F.lit(-1))
    return F.when(value.isNotNull(), (clamped * F.coalesce(neg, one)).cast(_TERM))


def _polarity_of(text: Column, rows: list) -> Column:
    """Expression: lexicon polarity (double) of a cleaned text; 0.0 for NULL or no sentiment words.

    The token array is bound once as a lambda variable, so neighbour lookups
    read it by position without re-running the regular expression. The maps are
    searched for sentiment words only, which a hash set tells from the rest.
    """
    polarity, intensity, negation = _lexicon_maps(rows)
    sentiment_words = sorted({r["word"] for r in rows if r["kind"] == "polarity"})

    def score(t: Column) -> Column:
        def assess(token: Column, i: Column) -> Column:
            value = F.try_element_at(polarity, token)
            before = F.get(t, i - 1)
            boost = F.try_element_at(intensity, before)
            negator_at = F.when(boost.isNotNull(), F.get(t, i - 2)).otherwise(before)
            neg = F.try_element_at(negation, negator_at)
            return F.when(token.isin(sentiment_words), _assessment(value, boost, neg, F.get(t, i + 1)))

        terms = F.filter(F.transform(t, assess), lambda x: x.isNotNull())
        total = F.aggregate(terms, F.lit(0).cast(_SUM), lambda acc, x: (acc + x).cast(_SUM))
        return F.when(F.size(terms) > 0, total.cast("double") / F.size(terms))

    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)
    return F.coalesce(F.get(F.transform(F.array(tokens), score), 0), F.lit(0.0))


def score_polarity(
    df: DataFrame, lexicon: DataFrame, text_col: str = "text", out: str = "polarity", inline_limit: int = INLINE_ROWS
) -> DataFrame:
    """Add ``out`` (double) with the lexicon polarity of the cleaned text in ``text_col``.

    Lexicons of up to ``inline_limit`` rows are inlined into the plan; larger
    ones are joined (``polarity_by_join``), with the same result.
    """
    words = small_table(lexicon.select("word", "kind", "value"), inline_limit)
    if words is None:
        return polarity_by_join(df, lexicon, text_col, out)
    return df.withColumn(out, _polarity_of(F.col(text_col), words))


def polarity_by_join(df: DataFrame, lexicon: DataFrame, text_col: str = "text", out: str = "polarity") -> DataFrame:
    """Lexicon polarity for lexicons too large to inline: a join on tokens.

    Polarity depends only on the text, so the work runs once per distinct text
    (combined map-side before its shuffle). Tokens are exploded with their
    position and joined to the lexicon, pivoted to one row per word; the
    intensifier before a word, the negator before that, and a following '!' are
    read with ``lag`` / ``lead`` over one text's tokens, which is bounded by the
    text's length. Terms are summed as exact decimals per text and the result
    joins back to every row on the text; NULL text and texts without sentiment
    words score 0.0.
    """
    texts = df.select(F.col(text_col).alias("__text")).filter(F.col("__text").isNotNull()).distinct()
    tokens = texts.select("__text", F.posexplode(F.regexp_extract_all(F.lower("__text"), F.lit(TOKEN), 0)).alias("pos", "tok"))
    value = F.col("value").cast("decimal(4,2)")
    words = lexicon.groupBy(F.col("word").alias("tok")).agg(
        *[F.max(F.when(F.col("kind") == F.lit(k), value)).alias(k) for k in ("polarity", "intensifier", "negator")]
    )
    looked_up = tokens.join(words, "tok", "left")
    by_pos = Window.partitionBy("__text").orderBy("pos")
    boost = F.lag("intensifier", 1).over(by_pos)
    neg = F.when(boost.isNotNull(), F.lag("negator", 2).over(by_pos)).otherwise(F.lag("negator", 1).over(by_pos))
    terms = looked_up.select("__text", _assessment(F.col("polarity"), boost, neg, F.lead("tok", 1).over(by_pos)).alias("term"))
    per_text = (
        terms.filter(F.col("term").isNotNull())
        .groupBy(F.col("__text").alias("__pt"))
        .agg((F.sum(F.col("term").cast(_SUM)).cast("double") / F.count(F.lit(1))).alias("__polarity"))
    )
    joined = df.join(per_text, df[text_col] == per_text["__pt"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__polarity"), F.lit(0.0))).drop("__pt", "__polarity")


def sentiment_code(polarity: Column) -> Column:
    return F.when(polarity > 0, F.lit(POSITIVE)).when(polarity < 0, F.lit(NEGATIVE)).otherwise(F.lit(NEUTRAL))


def label_sentiment(df: DataFrame, polarity_col: str = "polarity", out: str = "sentiment_label") -> DataFrame:
    """Polarity > 0 gives 1, < 0 gives 0, otherwise (including 0 and NULL) 2."""
    return df.withColumn(out, sentiment_code(F.col(polarity_col)).cast("int"))


def sentiment_subset(labelled: DataFrame, label: int = POSITIVE) -> DataFrame:
    return labelled.filter(F.col("sentiment_label") == F.lit(label))


def sentiment_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("count"))
