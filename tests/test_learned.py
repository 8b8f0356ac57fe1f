"""Held-out accuracy of the learned sentiment and language models against the rule-based labels."""

import os

import pytest
from pyspark.sql import functions as F

from postpulse.operators import learned as L
from postpulse.plans import reports
from postpulse.sources import tables as tb


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_sentiment_model_at_least_matches_lexicon(spark, tables):
    pred = reports.learned_sentiment_classifier(spark, tables)
    labelled = reports.prepare_labelled_posts(spark, tables)
    assert pred.count() == labelled.count() == pred.select("id").distinct().count()
    assert {r[0] for r in pred.select("predicted").distinct().collect()} <= {-1, 0, 1}
    held = tb.annotations(spark, tables).filter(L.held_out(F.col("post_id")) & F.col("sentiment").isNotNull())
    lex = labelled.select("id", L.lexicon_on_human_scale(F.col("sentiment_label")).alias("lex"))
    rows = held.join(pred, held.post_id == pred.id).join(lex, "id")
    model_acc, lex_acc = rows.agg(F.avg((F.col("predicted") == F.col("sentiment")).cast("double")),
                                  F.avg((F.col("lex") == F.col("sentiment")).cast("double"))).first()
    assert model_acc >= lex_acc


def test_language_model_beats_word_lists(spark, tables):
    pred = reports.learned_language_identifier(spark, tables)
    assert pred.count() == tb.posts(spark, tables).select("id", "text").distinct().count()
    held = tb.annotations(spark, tables).filter(L.held_out(F.col("post_id")) & F.col("lang").isNotNull()).select(
        "post_id", F.lower(F.trim("lang")).alias("gold"))
    detected = reports.detect_language(spark, tables)
    words = tb.posts(spark, tables).join(detected, ["id", "ingested_at"]).select(
        "id", "text", F.when(F.col("lang") == "unknown", "und").otherwise(F.col("lang")).alias("det")).distinct()
    rows = held.join(pred, held.post_id == pred.id).join(words, ["id", "text"])
    model_acc, rule_acc = rows.agg(F.avg((F.col("lang") == F.col("gold")).cast("double")),
                                   F.avg((F.col("det") == F.col("gold")).cast("double"))).first()
    assert model_acc >= rule_acc


def test_labelled_posts_by_learned_language(spark, sf001):
    """Held-out posts are sorted into English and others at least as well as by the word lists."""
    posts, seen = spark.read.parquet(f"{sf001}/posts.parquet"), spark.read.parquet(f"{sf001}/annotations.parquet")
    enters = {r.id for r in posts.where("text IS NOT NULL AND NOT startswith(text, 'RT')").select("id").distinct().collect()}
    held = [(r.post_id, r.lang.strip().lower() == "en") for r in seen.where("post_id % 5 = 0 AND lang IS NOT NULL").collect() if r.post_id in enters]
    right = []
    for job in (reports.labelled_posts_learned_language, reports.prepare_labelled_posts):
        rows = job(spark, sf001).select("id", "lang").collect()
        ids = {r.id for r in rows}
        assert len(ids) == len(rows) and ids <= enters and {r.lang for r in rows} == {"en"}
        right.append(sum((post in ids) == english for post, english in held))
    assert held and right[0] >= right[1]


def test_sentiment_fit_takes_small_partitions_together(spark, monkeypatch):
    """Made-up posts in 40 partitions: every pass of the fits runs in one task, and the model learns the labels."""
    fitted = []
    fit = L.Pipeline.fit
    monkeypatch.setattr(L.Pipeline, "fit", lambda self, rows: fitted.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    posts = spark.range(1, 201, 1, 40).selectExpr(
        "id", "if(id % 2 = 0, 'good day', 'bad day') text", "if(id % 2 = 0, 0.5D, -0.5D) polarity", "if(id % 2 = 0, 1, 0) sentiment_label")
    annotations = posts.selectExpr("id post_id", "if(id % 2 = 0, 1, -1) sentiment")
    model = L.train_sentiment(posts, annotations)
    assert fitted == [1, 1, 1]
    assert L.predict_sentiment(model, posts).where("predicted != if(id % 2 = 0, 1, -1)").isEmpty()


def test_language_training_reads_posts_once(spark):
    """Made-up posts: however many passes the fit takes, the rows before it are computed once."""
    seen = spark.sparkContext.accumulator(0)

    def count(text):
        seen.add(1)
        return text

    posts = spark.createDataFrame([(i, "the cat" if i % 2 else "der hund", "en" if i % 2 else "de") for i in range(1, 5)], "id long, text string, detected string")
    annotations = posts.select(F.col("id").alias("post_id"), F.col("detected").alias("lang"))
    counted = posts.withColumn("text", F.udf(count, "string").asNondeterministic()("text"))
    L.train_language(counted, annotations)
    assert seen.value == 4


def test_language_scores_are_those_of_the_fitted_pipeline(spark):
    """Made-up texts with other scripts, astral characters, unseen words and no text: same languages, one pass over the texts."""
    texts = ["the cat, the dog", "der hund und\tdie katze!", "кошка и собака", "猫と犬 😀😀", "", None, "?", "a", "DER Hund-katze 😀", "zzz qqq", "cat dog — İstanbul"]
    posts = spark.createDataFrame([(i, t, d) for i, (t, d) in enumerate(zip(texts, ["en", "de", "unknown", None] * 3), 1)], "id long, text string, detected string")
    languages = spark.createDataFrame([(1, "en"), (2, "de"), (3, "ru"), (4, "ja"), (7, "und")], "post_id long, lang string")
    model = L.train_language(posts, languages)
    found = L.predict_language(model, posts.union(spark.createDataFrame([(99, "the hund", "fr")], posts.schema)))
    want = model.transform(L._language_features(posts.union(spark.createDataFrame([(99, "the hund", "fr")], posts.schema))))
    assert {r.id: r.lang for r in found.collect()} == {r.id: r.ml_lang for r in want.collect()}
    plan = found.where("lang = 'en'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan
