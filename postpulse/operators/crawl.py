"""Crawl-level views of raw posts: current rows, re-crawls, lateness, authors and reposts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.functions import times as TM
from postpulse.operators.language import LETTER_RUN
from postpulse.operators.prepare import dedup_posts, drop_reposts, latest_crawl_order
from postpulse.session import materialize

CURRENT_COLUMNS = ["id", "author", "posted_at", "replies", "likes", "retweets", "text", "first_seen", "last_seen", "versions"]
_ROW_FIELDS = ["author", "posted_at", "replies", "likes", "retweets", "text"]
CRAWL_COLUMNS = ["id", "ingested_at", *_ROW_FIELDS]
MENTION = "@[A-Za-z0-9_]+"


def first_crawl_order() -> Column:
    """Earliest ``ingested_at`` first; among tied copies the one with non-NULL likes, then by content."""
    return F.struct(
        (-F.unix_micros(F.col("ingested_at"))).alias("age"), F.col("likes").isNotNull().alias("has_likes"), F.col("likes"), F.col("replies"),
        F.col("retweets"), F.col("author"), F.col("posted_at"), F.col("text"),
    )


def calendar_dates(posts: DataFrame) -> DataFrame:
    return posts.select("id", "ingested_at", "posted_at", T.calendar_date(F.col("posted_at")).alias("date"))


def parse_post_times(posts: DataFrame) -> DataFrame:
    fmt = TM.post_time_format(F.col("posted_at"))
    staged = posts.select("id", "ingested_at", "posted_at", fmt.alias("format"))
    utc = TM.posted_utc(F.col("posted_at"), F.col("format"))
    return staged.select(
        "id", "ingested_at", "format", utc.alias("posted_utc"),
    ).withColumn("delay_seconds", TM.delay_seconds(F.col("ingested_at"), F.col("posted_utc")))


def crawl_state(posts: DataFrame) -> DataFrame:
    """Per id: the latest copy (as a struct that sorts by ``latest_crawl_order``), first and last ``ingested_at``."""
    return merge_crawl_states(posts.select(
        "id", latest_crawl_order().alias("latest"), F.col("ingested_at").alias("first_seen"), F.col("ingested_at").alias("last_seen")
    ))


def crawl_versions(posts: DataFrame) -> DataFrame:
    """The set of distinct ``(id, ingested_at)`` crawls; a union followed by distinct merges it."""
    return posts.select("id", "ingested_at").distinct()


def merge_crawl_states(states: DataFrame) -> DataFrame:
    """Reduce rows of ``crawl_state`` to one per id, in any order and any number of steps."""
    return states.groupBy("id").agg(
        F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def current_posts(state: DataFrame, versions: DataFrame) -> DataFrame:
    """The current posts table: latest copy per id with first/last seen and distinct crawl count."""
    counts = versions.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return state.join(counts, "id").select(
        "id", *[F.col("latest")[c].alias(c) for c in _ROW_FIELDS], "first_seen", "last_seen", "versions"
    )


def upsert_post_recrawls(posts: DataFrame) -> DataFrame:
    """Current posts from all rows at once (the fixed point of merging every batch)."""
    return current_posts(crawl_state(posts), crawl_versions(posts))


def crawl_log(rows: DataFrame) -> DataFrame:
    """One row per distinct ``(id, ingested_at)``; only the latest of an id keeps the post's columns.

    It also has ``first_seen`` and ``versions``, so current posts are read without
    grouping. Rows of the log can be merged with new ones by the same step.
    """
    copies = Window.partitionBy("id").orderBy(latest_crawl_order())
    crawls = Window.partitionBy("id").orderBy("ingested_at")
    following = F.lead("ingested_at").over(copies)
    last = F.col("following").isNull()
    seen = rows.select(
        "*", following.alias("following"), F.first("ingested_at").over(copies).alias("first_seen"),
        F.dense_rank().over(crawls).cast("bigint").alias("versions"),
    ).where(last | (F.col("following") != F.col("ingested_at")))
    return seen.select(
        "id", "ingested_at", *[F.when(last, F.col(c)).alias(c) for c in [*_ROW_FIELDS, "first_seen", "versions"]])


def current_crawls(log: DataFrame) -> DataFrame:
    """The current posts of a ``crawl_log``."""
    return log.where("versions IS NOT NULL").withColumn("last_seen", F.col("ingested_at")).select(*CURRENT_COLUMNS)


def recrawl_summary(posts: DataFrame) -> DataFrame:
    """Ids crawled at least twice: crawl count, likes at first and last crawl, whether the text changed."""
    per_id = posts.groupBy("id").agg(
        F.countDistinct("ingested_at").alias("crawls"),
        F.max(first_crawl_order()).alias("first"),
        F.max(latest_crawl_order()).alias("last"),
    )
    return per_id.filter(F.col("crawls") >= 2).select(
        "id", F.col("crawls").cast("bigint").alias("crawls"),
        F.col("first.likes").alias("likes_first"), F.col("last.likes").alias("likes_last"),
        (~F.col("first.text").eqNullSafe(F.col("last.text"))).alias("text_changed"),
    )


def late_arrival_report(posts: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per UTC posting day: posts first seen, how many first arrived at or after day + 3 days, largest delay."""
    first = posts.groupBy("id").agg(F.min("ingested_at").alias("ingested_at"), F.max(first_crawl_order().dropFields("text")).alias("f"))
    timed = parse_post_times(first.select("id", "ingested_at", "f.posted_at"))
    # UTC calendar day of the instant, independent of the session time zone.
    day = F.floor(F.unix_micros("posted_utc") / F.lit(86_400_000_000)).cast("int")
    timed = timed.filter(F.col("posted_utc").isNotNull()).withColumn("date", F.date_from_unix_date(day))
    deadline = (F.unix_date("date").cast("bigint") + late_after_days) * F.lit(86_400_000_000)
    return timed.groupBy("date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.unix_micros("ingested_at") >= deadline).cast("bigint").alias("late"),
        F.max("delay_seconds").alias("max_delay_seconds"),
    )


def repost_share_daily(posts: DataFrame, prefix: str = "RT") -> DataFrame:
    """Share of reposts among the current rows of distinct posts, per calendar date."""
    current = dedup_posts(posts).withColumn("date", T.calendar_date(F.col("posted_at"))).filter(F.col("date").isNotNull())
    return current.groupBy("date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.coalesce(T.is_repost(F.col("text"), prefix), F.lit(False))).cast("bigint").alias("reposts"),
    ).withColumn("share", F.col("reposts") / F.col("posts"))


def author_post_counts(posts: DataFrame) -> DataFrame:
    """Per author (NULL is one value): distinct posts, rows, and share of all distinct (author, id) pairs."""
    per_author = materialize(posts.groupBy("author").agg(F.countDistinct("id").alias("posts"), F.count(F.lit(1)).alias("rows")))
    total = per_author.agg(F.sum("posts").alias("__total")).withColumn("__one", F.lit(1))
    return (
        per_author.withColumn("__one", F.lit(1))
        .join(F.broadcast(total), "__one")
        .select("author", F.col("posts").cast("bigint").alias("posts"), F.col("rows").cast("bigint").alias("rows"),
                (F.col("posts") / F.col("__total")).alias("share"))
    )


def template(text: Column) -> Column:
    """The words of a raw text without web addresses and mentions; texts that differ in numbers only are alike."""
    return F.concat_ws(" ", F.regexp_extract_all(F.lower(F.regexp_replace(T.strip_urls(text), MENTION, "")), F.lit(LETTER_RUN), 0))


def template_accounts(posts: DataFrame, least_posts: int = 20, posts_per_template: int = 10) -> DataFrame:
    """For each author, how many templates the posts fill in, and which one most often.

    Reposts are left out. An author of ``least_posts`` or more who repeats each template
    ``posts_per_template`` times on average counts as a ``machine``.
    """
    own = drop_reposts(dedup_posts(posts)).where("author IS NOT NULL")
    used = own.groupBy("author", template(F.col("text")).alias("template")).agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("n"), "template"))
    found = used.groupBy("author").agg(F.sum("n").alias("posts"), F.count(F.lit(1)).alias("templates"), top.alias("top"))
    machine = (F.col("posts") >= least_posts) & (F.col("posts") >= posts_per_template * F.col("templates"))
    return found.select(
        "author", "posts", "templates", F.col("top.template").alias("top_template"),
        (-F.col("top.n")).alias("top_template_posts"), machine.alias("machine"),
    )


def approx_daily_authors(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct authors per date from HyperLogLog++ sketches (mergeable, fixed size per date)."""
    dated = posts.select(T.calendar_date(F.col("posted_at")).alias("date"), "author").filter(
        F.col("date").isNotNull() & F.col("author").isNotNull()
    )
    return dated.groupBy("date").agg(F.approx_count_distinct("author", rsd).cast("bigint").alias("authors"))


def approx_top_authors(posts: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy-posting authors (at least ``share`` of all rows) from one frequent-items sketch pass.

    The sketch keeps at most 200 / ``share`` counters per task and merges across
    tasks; its count error is a small fraction of N (well below share / 2), so
    reporting estimates at or above 0.75 * share * N keeps every heavy author
    and no author below half the share. At most 2 / ``share`` authors reach half
    the share, so that many are asked for.
    """
    k, tracked = math.ceil(2 / share), math.ceil(200 / share)
    agg = posts.filter(F.col("author").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(author, {k}, {tracked})").alias("top")
    )
    items = agg.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("author"), F.col("t.count").cast("bigint").alias("rows"), "n"
    )
    return items.filter(F.col("rows") >= F.lit(0.75 * share) * F.col("n")).select("author", "rows")


def daily_language_counts(tagged: DataFrame) -> DataFrame:
    """Distinct ids per (calendar date, detected language); rows carry ``lang``."""
    dated = tagged.withColumn("date", T.calendar_date(F.col("posted_at"))).filter(F.col("date").isNotNull())
    return dated.groupBy("date", "lang").agg(F.countDistinct("id").cast("bigint").alias("posts"))


def hourly_arrivals(posts: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per UTC hour of posting and post id: rows that arrived on time and late, and how the id counts.

    A row is late from ``late_hours`` after the hour's end on. An id with rows of both kinds counts as on time. Rows
    without a readable time are left out. This is what a stream of hourly counts should come to.
    """
    hour = F.floor(F.unix_seconds("posted_utc") / 3600)
    rows = parse_post_times(posts).where("posted_utc IS NOT NULL").select("id", hour.alias("h"), F.unix_seconds("ingested_at").alias("arrived"))
    on_time = F.col("arrived") < (F.col("h") + 1 + late_hours) * 3600
    counts = rows.groupBy("h", "id").agg(F.count_if(on_time).alias("on_time_rows"), F.count_if(~on_time).alias("late_rows"))
    return counts.select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "id", "on_time_rows", "late_rows",
        F.when(F.col("on_time_rows") > 0, "posts").otherwise("late").alias("counted_as"),
    )
