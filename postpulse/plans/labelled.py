"""Labelled posts: the shared input of all trend, engagement and price jobs.

Steps, in this order:

1. drop rows whose text is NULL or starts with ``RT`` (case-sensitive);
2. detect the language of the raw text and keep English;
3. keep one row per post id, the latest crawl (ties: non-NULL likes);
4. replace the text by its cleaned form;
5. score polarity on the cleaned text and derive the sentiment code;
6. derive the calendar date from the time text.

The repost and language tests apply before de-duplication because copies of
one id may differ in text. Word lists and lexicons of any size give the same
result; see ``postpulse.operators.model``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators.language import keep_language
from postpulse.operators.prepare import dedup_posts, drop_reposts
from postpulse.operators.sentiment import label_sentiment, score_polarity
from postpulse.session import materialize

LABELLED_COLUMNS = [
    "id", "author", "date", "lang", "text", "polarity", "sentiment_label",
    "likes", "replies", "retweets", "ingested_at",
]

LABELLED_SCHEMA = (
    "id bigint, author string, date date, lang string, text string, polarity double, sentiment_label int, "
    "likes bigint, replies bigint, retweets bigint, ingested_at timestamp"
)


def dedup_input(posts: DataFrame, profiles: DataFrame, lang: str = "en") -> DataFrame:
    """Steps 1 and 2: the English non-repost rows that enter de-duplication, repeats kept."""
    kept = drop_reposts(posts)
    return keep_language(kept, profiles, lang)


def label_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Steps 4 to 6 on rows that already carry ``lang``: clean, score, label, date."""
    cleaned = posts.withColumn("text", T.clean_text(F.col("text")))
    scored = label_sentiment(score_polarity(cleaned, lexicon))
    return scored.withColumn("date", T.calendar_date(F.col("posted_at")))


def prepare_labelled_posts(posts: DataFrame, profiles: DataFrame, lexicon: DataFrame, lang: str = "en") -> DataFrame:
    """Deduplicated English posts with cleaned text, polarity, sentiment code and date.

    Reposts and other languages are dropped before the shuffle by id.
    """
    return label_posts(dedup_posts(dedup_input(posts, profiles, lang)), lexicon).select(*LABELLED_COLUMNS)


def write_labelled_posts(labelled: DataFrame, path: str) -> None:
    """Store labelled posts partitioned by date, so that readers of a period open only its folders.

    Rows are dealt by ranges of (date, id): each task writes a few whole days, and
    only a day that is busier than a task's share is spread over several files. The
    rows are stored once first, so the sampling pass that picks the range bounds
    reads them instead of re-running the text pipeline.
    """
    dealt = materialize(labelled).repartitionByRange("date", "id").sortWithinPartitions("date", "id")
    dealt.write.mode("overwrite").partitionBy("date").parquet(path)


def read_labelled_posts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LABELLED_SCHEMA).parquet(path).select(*LABELLED_COLUMNS)
