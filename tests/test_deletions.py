"""Deletion notices before, between and after crawls of made-up posts."""

import datetime as dt

from postpulse.plans import deletions, incremental

COLUMNS = "id long, author string, posted_at string, replies long, likes long, retweets long, text string, ingested_at timestamp"
DAYS = 1 << 50


def crawl(spark, ids, hour):
    rows = [(i, "ann", f"2020-01-{1 + i // DAYS:02d} 10:00:00+00", 0, 1, 0, "the price is good", dt.datetime(2020, 2, 1, hour)) for i in ids]
    return spark.createDataFrame(rows, COLUMNS)


def test_no_later_crawl_brings_a_post_back(spark, tmp_path):
    store = f"file://{tmp_path}/store"
    profiles = spark.createDataFrame([("en", "the"), ("en", "is")], "lang string, word string")
    lexicon = spark.createDataFrame([("good", "polarity", 0.5)], "word string, kind string, value double").selectExpr(
        "word", "kind", "cast(value AS decimal(4,2)) AS value")

    def notice(*ids):
        deletions.delete_posts(spark, spark.createDataFrame([(i,) for i in ids], "id long"), store)

    def held():
        tables = [incremental.read_current_posts(spark, f"{store}/current"), incremental.read_labelled(spark, f"{store}/labelled")]
        current, labelled = ({r.id for r in table.collect()} for table in tables)
        assert current == labelled
        trend = {r.date.day: r.positive for r in incremental.read_trend(spark, f"{store}/trend").collect()}
        assert trend == {day: n for day in range(1, 6) if (n := sum(1 + i // DAYS == day for i in current))}
        return current

    notice(1, 99)
    deletions.merge_posts(spark, crawl(spark, [1, 2, 3, DAYS + 1], 1), profiles, lexicon, store)
    assert held() == {2, 3, DAYS + 1}
    notice(DAYS + 1, 12345, None)
    assert held() == {2, 3}
    notice(DAYS + 1)
    deletions.merge_posts(spark, crawl(spark, [1, 3, 99, DAYS + 1, DAYS + 2, 4 * DAYS], 2), profiles, lexicon, store)
    assert held() == {2, 3, DAYS + 2, 4 * DAYS}
    notice(3, 4 * DAYS)
    assert held() == {2, DAYS + 2}


def test_posts_are_removed_a_few_ids_at_a_time(spark, tmp_path, monkeypatch):
    """Made-up posts in three ranges: more notices than are sent to the tasks at once."""
    monkeypatch.setattr(deletions, "IDS_AT_ONCE", 1)
    store = f"{tmp_path}/store"
    incremental.merge_recrawls(spark, crawl(spark, [1, 2, 3, DAYS, 2 * DAYS, 2 * DAYS + 1], 1), f"{store}/current")
    deletions.delete_posts(spark, spark.createDataFrame([(i,) for i in (1, 2, DAYS, 2 * DAYS)], "id long"), store)
    assert {r.id for r in incremental.read_current_posts(spark, f"{store}/current").collect()} == {3, 2 * DAYS + 1}
