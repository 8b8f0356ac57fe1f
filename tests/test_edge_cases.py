"""Times, dates and merges that must not go wrong."""

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.functions import times
from postpulse.operators import stats
from postpulse.plans import incremental, store
from postpulse.sources import csv


def test_times_that_are_none(spark):
    texts = ["1546300800", "12345678901234", "9999999999999999999", "2019-01-01 00:00:00+00\n", "2019-01-01\n", "2019-01-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("format", times.post_time_format(F.col("t")))
    rows = rows.select("format", times.posted_utc(F.col("t"), F.col("format")).alias("at"), T.calendar_date(F.col("t")).alias("date")).collect()
    assert [r.format for r in rows] == ["epoch"] + ["invalid"] * 5
    assert [r.at is None for r in rows] == [False] + [True] * 5
    assert [r.date is None for r in rows] == [True, True, True, False, True, False]


def test_no_pairs_count_as_zero(spark):
    row = stats.kendall_tau(spark.createDataFrame([], "x double, y double"), "x", "y").first()
    assert (row.n, row.tau) == (0, None)


@pytest.mark.parametrize("stop_at", range(3))
def test_an_interrupted_merge_is_completed(spark, tmp_path, monkeypatch, stop_at):
    """Posts are made up for the test. The merge stops at its first, second or third overwrite or count."""
    schema = "id long, author string, posted_at string, replies long, likes long, retweets long, text string, ingested_at timestamp"
    when = F.to_timestamp(F.lit("2019-01-05 00:00:00"))
    post = lambda i, day, word: (i, "a", f"2019-01-0{day} 10:00:00+00", 0, 0, 0, f"the {word} day", None)
    batches = [spark.createDataFrame(rows, schema).withColumn("ingested_at", F.timestamp_add("DAY", F.lit(n), when)) for n, rows in enumerate([
        [post(i, 1 + i % 3, "good") for i in range(6)], [post(i, 2, "bad") for i in range(4)],
    ])]
    profiles = spark.createDataFrame([("en", "the")], "lang string, word string")
    lexicon = spark.createDataFrame([("good", "polarity", 0.5), ("bad", "polarity", -0.5)], "word string, kind string, value double")
    target, trend = f"{tmp_path}/posts", f"{tmp_path}/trend"
    merge = lambda batch: incremental.merge_labelled(spark, batch, profiles, lexicon, target, trend)
    merge(batches[0])

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        overwrite, calls = incremental.replace_partitions, iter(range(9))
        patch.setattr(incremental, "replace_partitions", lambda *a: stop() if next(calls) == stop_at else overwrite(*a))
        if stop_at == 2:
            patch.setattr(incremental, "recount_trend", stop)
        with pytest.raises(InterruptedError):
            merge(batches[1])
    merge(batches[1])
    found = {str(r.date): tuple(r)[1:] for r in incremental.read_trend(spark, trend).collect()}
    posts = incremental.read_labelled(spark, target).groupBy("date").count().collect()
    assert {day: sum(counts) for day, counts in found.items()} == {str(r.date): r["count"] for r in posts}
    assert found.keys() == {"2019-01-02", "2019-01-03"} and sum(map(sum, found.values())) == 6


def test_a_batch_leaves_other_id_ranges_alone(spark, tmp_path):
    """Posts are made up for the test; each batch holds the ids of one day, and the last one re-crawls the second day."""
    target, day = str(tmp_path / "posts"), store.NARROWEST_RANGE
    columns = "id long, author string, posted_at string, replies long, likes long, retweets long, text string, ingested_at timestamp"

    def merge(day_of_id, likes, hour):
        rows = spark.createDataFrame([(day_of_id * day + i, "a", "", 0, likes, 0, "x", None) for i in range(3)], columns)
        when = F.to_timestamp(F.lit(f"2019-01-05 {hour:02}:00:00"))
        incremental.merge_recrawls(spark, rows.withColumn("ingested_at", when), target)
        return {p.parent.name: p.name for p in (tmp_path / "posts" / "state").glob("*/*.parquet")}

    for n in range(4):
        before = merge(n, 1, n)
    after = merge(1, 5, 9)
    assert len(before) == 4 and {k for k in after if after[k] != before[k]} == {"id_range=1"}
    posts = incremental.read_current_posts(spark, target).collect()
    assert sorted((r.id // day, r.likes, r.versions) for r in posts) == sorted([(n, 5 if n == 1 else 1, 1 + (n == 1)) for n in range(4)] * 3)


def test_csv_quarantine_keeps_fields_as_read(spark, tmp_path):
    """The records are made up for the test; the second has a malformed number."""
    path = tmp_path / "posts.csv"
    path.write_text("id,user,timestamp,replies,likes,retweets,text\n1,a,2019-01-01,0,5,0,x\n2,b,2019-01-01,0,5.x,0,y\n")
    posts, quarantine = csv.read_posts_csv(spark, str(path))
    assert [(r.id, r.likes) for r in posts.orderBy("id").collect()] == [(1, 5), (2, None)]
    assert [(r.id, r.author, r.likes) for r in quarantine.collect()] == [("2", "b", "5.x")]


def test_current_posts_are_read_without_a_shuffle(spark, tmp_path):
    """Made-up crawls of one post, the first batch merged twice: each merge already has the counts."""
    posts = spark.range(3).selectExpr(
        "1L AS id", "'a' AS author", "'2019-01-01' AS posted_at", "0L AS replies", "id AS likes", "0L AS retweets", "'t' AS text",
        "timestamp_seconds(1546300800 + id) AS ingested_at")
    for batch in (posts.where("likes <> 1"), posts.where("likes = 1"), posts.where("likes <> 1")):
        incremental.merge_recrawls(spark, batch, str(tmp_path / "posts"))
    current = incremental.read_current_posts(spark, str(tmp_path / "posts"))
    assert [(r.likes, r.versions, (r.last_seen - r.first_seen).seconds) for r in current.collect()] == [(2, 3, 2)]
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
