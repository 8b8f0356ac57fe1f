"""Report jobs over a folder of raw tables.

Each job takes a session and the folder holding the raw tables (``posts``,
``prices``, ``lexicon``, ``lang_profiles``, ``annotations`` as Parquet) and
returns a DataFrame. Jobs whose purpose is a stored table write it below the
session's checkpoint folder and return the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators import annotations as A
from postpulse.operators import class_test, consensus
from postpulse.operators import crawl as C
from postpulse.operators import engagement as E
from postpulse.operators import influence as I
from postpulse.operators import learned as L
from postpulse.operators import market as M
from postpulse.operators import prepare as P
from postpulse.operators import price_studies
from postpulse.operators import quality as Q
from postpulse.operators import sentiment as S
from postpulse.operators import stats as ST
from postpulse.operators import topics
from postpulse.operators import trend as TR
from postpulse.operators import wording as W
from postpulse.operators.language import detect_language as tag_language
from postpulse.operators.language import keep_language as keep_lang
from postpulse.operators.language import language_counts as count_languages
from postpulse.plans.labelled import LABELLED_COLUMNS, dedup_input, label_posts, read_labelled_posts, write_labelled_posts
from postpulse.plans import refresh
from postpulse.plans.labelled import prepare_labelled_posts as labelled_posts
from postpulse.session import materialize, run_folder
from postpulse.sources import tables as tb

START, END = M.PERIOD_START, M.PERIOD_END


def _labelled(spark: SparkSession, d: str) -> DataFrame:
    return labelled_posts(tb.posts(spark, d), tb.lang_profiles(spark, d), tb.lexicon(spark, d))


def _text_rows(spark: SparkSession, d: str, fn) -> DataFrame:
    posts = tb.posts(spark, d)
    return posts.select("id", "ingested_at", fn(F.col("text")).alias("text"))


# ---- raw-row transforms ---------------------------------------------------------------------


def strip_emoji(spark: SparkSession, d: str) -> DataFrame:
    return _text_rows(spark, d, T.strip_emoji)


def strip_urls(spark: SparkSession, d: str) -> DataFrame:
    return _text_rows(spark, d, T.strip_urls)


def strip_special(spark: SparkSession, d: str) -> DataFrame:
    return _text_rows(spark, d, T.strip_special)


def clean_text(spark: SparkSession, d: str) -> DataFrame:
    return _text_rows(spark, d, T.clean_text)


def calendar_date(spark: SparkSession, d: str) -> DataFrame:
    return C.calendar_dates(tb.posts(spark, d))


def parse_post_times(spark: SparkSession, d: str) -> DataFrame:
    return C.parse_post_times(tb.posts(spark, d))


def missing_text(spark: SparkSession, d: str) -> DataFrame:
    return P.missing_text(tb.posts(spark, d))


def drop_reposts(spark: SparkSession, d: str) -> DataFrame:
    return P.drop_reposts(tb.posts(spark, d))


def _tagged(spark: SparkSession, d: str) -> DataFrame:
    """Every raw posts row with its detected language."""
    return tag_language(tb.posts(spark, d), tb.lang_profiles(spark, d))


def detect_language(spark: SparkSession, d: str) -> DataFrame:
    return _tagged(spark, d).select("id", "ingested_at", "lang")


def keep_language(spark: SparkSession, d: str, lang: str = "en") -> DataFrame:
    return keep_lang(tb.posts(spark, d), tb.lang_profiles(spark, d), lang).select("id", "ingested_at", "text")


def language_counts(spark: SparkSession, d: str) -> DataFrame:
    return count_languages(_tagged(spark, d))


def score_polarity(spark: SparkSession, d: str) -> DataFrame:
    posts = tb.posts(spark, d).select("id", "ingested_at", T.clean_text(F.col("text")).alias("text"))
    return S.score_polarity(posts, tb.lexicon(spark, d)).select("id", "ingested_at", "polarity")


def label_sentiment(spark: SparkSession, d: str) -> DataFrame:
    return S.label_sentiment(score_polarity(spark, d)).select("id", "ingested_at", "polarity", "sentiment_label")


# ---- de-duplication and audits ---------------------------------------------------------------


def _dedup_input(spark: SparkSession, d: str) -> DataFrame:
    return dedup_input(tb.posts(spark, d), tb.lang_profiles(spark, d))


def dedup_posts(spark: SparkSession, d: str) -> DataFrame:
    return P.dedup_posts(_dedup_input(spark, d).drop("lang")).select(*tb.POSTS_COLUMNS)


def duplicate_counts(spark: SparkSession, d: str) -> DataFrame:
    return P.duplicate_counts(_dedup_input(spark, d))


def top_duplicate_posts(spark: SparkSession, d: str, k: int = 20) -> DataFrame:
    return P.top_counts(P.duplicate_counts(_dedup_input(spark, d)), ["author", "id"], k)


# ---- labelled posts and daily series ----------------------------------------------------------


def prepare_labelled_posts(spark: SparkSession, d: str) -> DataFrame:
    """Build labelled posts, store them partitioned by date and return the stored table."""
    path = run_folder(spark, "labelled_posts")
    write_labelled_posts(_labelled(spark, d), path)
    return read_labelled_posts(spark, path)


def sentiment_counts(spark: SparkSession, d: str) -> DataFrame:
    return S.sentiment_counts(_labelled(spark, d))


def sentiment_subset(spark: SparkSession, d: str, label: int = S.POSITIVE) -> DataFrame:
    return S.sentiment_subset(_labelled(spark, d), label).select("id", "date", "sentiment_label", "likes", "replies", "retweets")


def daily_sentiment_counts(spark: SparkSession, d: str) -> DataFrame:
    return TR.daily_sentiment_counts(_labelled(spark, d))


def daily_sentiment_trend(spark: SparkSession, d: str) -> DataFrame:
    """The daily trend table, written below the checkpoint folder and read back."""
    path = run_folder(spark, "daily_sentiment_trend")
    TR.daily_sentiment_trend(_labelled(spark, d)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def peak_counts(spark: SparkSession, d: str) -> DataFrame:
    return TR.peak_counts(TR.daily_sentiment_trend(_labelled(spark, d)))


def peak_days(spark: SparkSession, d: str) -> DataFrame:
    return TR.peak_days(materialize(TR.daily_sentiment_trend(_labelled(spark, d))))


def monthly_sentiment_share(spark: SparkSession, d: str) -> DataFrame:
    return TR.monthly_sentiment_share(_labelled(spark, d))


def rolling_sentiment_week(spark: SparkSession, d: str) -> DataFrame:
    return TR.rolling_sentiment_week(materialize(TR.daily_sentiment_trend(_labelled(spark, d))))


def daily_language_counts(spark: SparkSession, d: str) -> DataFrame:
    return C.daily_language_counts(_tagged(spark, d))


def trend_vintages(spark: SparkSession, d: str) -> DataFrame:
    """The daily trend as it was known 0 to 30 days later, for backtests that must not look ahead."""
    order = Window.partitionBy("id").orderBy(P.latest_crawl_order())
    copies = _dedup_input(spark, d).withColumn("replaced_at", F.lead("ingested_at").over(order))
    return TR.trend_vintages(label_posts(copies, tb.lexicon(spark, d)))


def opinion_shift_sources(spark: SparkSession, d: str) -> DataFrame:
    """Whether opinion changes because people change their minds or because other people post."""
    return TR.opinion_shift_sources(_labelled(spark, d))


# ---- engagement -------------------------------------------------------------------------------


def _classes(spark: SparkSession, d: str) -> DataFrame:
    """Positive and negative posts, narrow columns only, stored once for the passes of each report."""
    return materialize(E.combine_classes(_labelled(spark, d)))


def combine_classes(spark: SparkSession, d: str) -> DataFrame:
    return _classes(spark, d)


def engaged_posts(spark: SparkSession, d: str) -> DataFrame:
    return E.engaged_posts(_classes(spark, d)).select("id", "sentiment_label", "metric", "value")


def engagement_report(spark: SparkSession, d: str) -> DataFrame:
    return E.engagement_report(_classes(spark, d))


def engagement_quantiles_approx(spark: SparkSession, d: str) -> DataFrame:
    return E.engagement_quantiles_approx(_classes(spark, d))


def engagement_box_stats(spark: SparkSession, d: str) -> DataFrame:
    return E.engagement_box_stats(_classes(spark, d))


def engagement_outliers(spark: SparkSession, d: str) -> DataFrame:
    return E.engagement_outliers(_classes(spark, d))


def engagement_density(spark: SparkSession, d: str) -> DataFrame:
    return E.engagement_density(_classes(spark, d))


def engagement_class_test(spark: SparkSession, d: str) -> DataFrame:
    """Whether negative posts draw more likes or replies than positive ones, overall and within authors."""
    return class_test.engagement_class_test(_labelled(spark, d))


# ---- prices and association -------------------------------------------------------------------


def log_return(spark: SparkSession, d: str) -> DataFrame:
    return M.log_return(tb.prices(spark, d))


def date_range(spark: SparkSession, d: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    return M.date_range(_labelled(spark, d), tb.prices(spark, d), start, end)


def daily_sentiment_mean(spark: SparkSession, d: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    return M.daily_sentiment_mean(_labelled(spark, d), start, end)


def _change(spark: SparkSession, d: str, value: str = "sent_avg", start: dt.date = START, end: dt.date = END) -> DataFrame:
    return M.sentiment_change(M.daily_sentiment_mean(_labelled(spark, d), start, end), value)


def sentiment_change(spark: SparkSession, d: str) -> DataFrame:
    return _change(spark, d)


def drop_warmup(spark: SparkSession, d: str) -> DataFrame:
    return M.drop_warmup(_change(spark, d))


def join_sentiment_price(spark: SparkSession, d: str) -> DataFrame:
    return M.join_sentiment_price(_change(spark, d), tb.prices(spark, d))


def _joined(spark: SparkSession, d: str, value: str = "sent_avg") -> DataFrame:
    """The joined daily series (one row per priced day), stored once: the statistics read it several times."""
    return materialize(M.drop_warmup(M.join_sentiment_price(_change(spark, d, value), tb.prices(spark, d))))


def minmax_scale(spark: SparkSession, d: str) -> DataFrame:
    scaled = ST.minmax_scale(_joined(spark, d).select("date", "var_sent", "var_price"), ["var_sent", "var_price"])
    return scaled.select("date", "var_sent", "var_price", "var_sent_norm", "var_price_norm")


def linear_fit(spark: SparkSession, d: str) -> DataFrame:
    return ST.linear_fit(minmax_scale(spark, d), "var_sent_norm", "var_price_norm")


def kendall_matrix(spark: SparkSession, d: str) -> DataFrame:
    return ST.kendall_matrix(_joined(spark, d), ["var_sent", "var_price"])


def kendall_significance(spark: SparkSession, d: str) -> DataFrame:
    return ST.kendall_significance(_joined(spark, d), "var_sent", "var_price")


def association(joined: DataFrame) -> DataFrame:
    """n, tau-b, and the least-squares line of scaled return on scaled sentiment change."""
    tau = ST.kendall_tau(joined, "var_sent", "var_price").select("n", "tau")
    scaled = ST.minmax_scale(joined.select("var_sent", "var_price"), ["var_sent", "var_price"])
    fit = ST.linear_fit(scaled, "var_sent_norm", "var_price_norm").select("slope", "intercept")
    return ST.join_one_row(tau, fit, []).select("n", "tau", "slope", "intercept")


def sentiment_price_association(spark: SparkSession, d: str) -> DataFrame:
    return association(_joined(spark, d))


def bootstrap_tau_interval(spark: SparkSession, d: str, replicates: int = 200) -> DataFrame:
    """95% percentile bootstrap interval of the sentiment-change / price-return Kendall tau."""
    return ST.bootstrap_tau(_joined(spark, d), "var_sent", "var_price", replicates=replicates)


def refresh_reports(spark: SparkSession, d: str) -> DataFrame:
    """Rebuild all report tables and return rows written per table; see ``refresh.reports_folder`` for where."""
    return refresh.refresh_reports(spark, d, refresh.reports_folder(spark, d), START, END)


def association_signed(spark: SparkSession, d: str) -> DataFrame:
    return association(_joined(spark, d, "sent_signed"))


def lagged_association(spark: SparkSession, d: str) -> DataFrame:
    pairs = M.lagged_pairs(_change(spark, d), tb.prices(spark, d))
    found = ST.kendall_tau(pairs, "var_sent", "var_price", keys=["lag"])
    lags = spark.range(-3, 4).select(F.col("id").cast("int").alias("lag"))
    return lags.join(found, "lag", "left").select("lag", F.coalesce("n", F.lit(0)).alias("n"), "tau")


def yearly_association(spark: SparkSession, d: str) -> DataFrame:
    joined = _joined(spark, d).withColumn("year", F.year("date"))
    return ST.kendall_tau(joined, "var_sent", "var_price", keys=["year"]).select(F.col("year").cast("int"), "n", "tau")


def return_forecast_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Whether a day's sentiment change predicts the next day's return, refitted every month on earlier days."""
    return price_studies.return_forecast_backtest(_change(spark, d), tb.prices(spark, d))


def surge_price_study(spark: SparkSession, d: str) -> DataFrame:
    """Returns in the week before and after days with a surge of posts, per mood of the surge."""
    return price_studies.surge_price_study(materialize(TR.daily_sentiment_trend(_labelled(spark, d))), tb.prices(spark, d))


# ---- wording ------------------------------------------------------------------------------------


def hashtag_trends(spark: SparkSession, d: str) -> DataFrame:
    """Posts per month and hashtag, by sentiment."""
    kept = P.dedup_posts(_dedup_input(spark, d)).withColumn("raw_text", F.col("text"))
    return W.hashtag_trends(label_posts(kept, tb.lexicon(spark, d)))


def day_keywords(spark: SparkSession, d: str) -> DataFrame:
    """The words that set each day's posts apart, to explain a busy day or a change of mood."""
    return W.day_keywords(materialize(_labelled(spark, d).select("date", "text")))


def post_topics(spark: SparkSession, d: str) -> DataFrame:
    """The main topic of every labelled post; the model and its held-out perplexity are stored beside each other."""
    posts = materialize(_labelled(spark, d).select("id", "date", "text"))
    texts = materialize(topics.learning_texts(posts))
    model, path = topics.train_topics(texts), run_folder(spark, "topics")
    if model is not None:
        model.write().save(f"{path}/model")
        quality = spark.range(1).select(F.lit(topics.held_out_perplexity(model, texts)).cast("double").alias("perplexity"))
        quality.write.parquet(f"{path}/quality")
    return topics.assign_topics(model, posts).drop("text")


def lexicon_candidates(spark: SparkSession, d: str) -> DataFrame:
    """Words outside the lexicon that set posts people call positive apart from those they call negative."""
    labelled = labelled_posts(_annotated(spark, d), tb.lang_profiles(spark, d), tb.lexicon(spark, d))
    return W.lexicon_candidates(materialize(labelled.select("id", "text")), tb.annotations(spark, d), tb.lexicon(spark, d))


# ---- validation and crawl views -----------------------------------------------------------------


def validate_posts(spark: SparkSession, d: str) -> DataFrame:
    """Write valid rows and quarantined rows as the tables ``valid`` and ``quarantine``; return the latter."""
    quarantine, valid = Q.validate_posts(tb.posts(spark, d))
    path = run_folder(spark, "validated_posts")
    valid.write.parquet(f"{path}/valid")
    quarantine.write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def validate_prices(spark: SparkSession, d: str) -> DataFrame:
    path = run_folder(spark, "prices_quarantine")
    Q.validate_prices(tb.prices(spark, d)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def price_calendar_gaps(spark: SparkSession, d: str) -> DataFrame:
    return Q.price_calendar_gaps(tb.prices(spark, d))


def author_post_counts(spark: SparkSession, d: str) -> DataFrame:
    return C.author_post_counts(tb.posts(spark, d))


def approx_daily_authors(spark: SparkSession, d: str) -> DataFrame:
    return C.approx_daily_authors(tb.posts(spark, d))


def approx_top_authors(spark: SparkSession, d: str) -> DataFrame:
    return C.approx_top_authors(tb.posts(spark, d))


def template_accounts(spark: SparkSession, d: str) -> DataFrame:
    """Accounts and the ready-made texts that they fill in, such as price tickers."""
    return C.template_accounts(tb.posts(spark, d))


def repost_influence(spark: SparkSession, d: str) -> DataFrame:
    """Influence of each account in the network of reposts."""
    return I.influence(I.repost_links(tb.posts(spark, d)))


def repost_share_daily(spark: SparkSession, d: str) -> DataFrame:
    return C.repost_share_daily(tb.posts(spark, d))


def late_arrival_report(spark: SparkSession, d: str) -> DataFrame:
    return C.late_arrival_report(tb.posts(spark, d))


def recrawl_summary(spark: SparkSession, d: str) -> DataFrame:
    return C.recrawl_summary(tb.posts(spark, d))


def stream_hourly_volume_exact(spark: SparkSession, d: str) -> DataFrame:
    """On-time and late rows per hour and post, which the hourly stream's counts should equal."""
    return C.hourly_arrivals(tb.posts(spark, d))


# ---- annotations --------------------------------------------------------------------------------


def annotator_agreement(spark: SparkSession, d: str) -> DataFrame:
    return A.annotator_agreement(tb.annotations(spark, d))


def consensus_labels(spark: SparkSession, d: str) -> DataFrame:
    """One human label per post; the annotators' errors are stored as a table of their own."""
    labels, errors = consensus.consensus_labels(tb.annotations(spark, d))
    errors.write.parquet(run_folder(spark, "annotator_errors"))
    return labels


def _annotated(spark: SparkSession, d: str) -> DataFrame:
    """All crawled copies of the posts that people annotated."""
    annotated = tb.annotations(spark, d).select(F.col("post_id").alias("id")).distinct()
    return tb.posts(spark, d).join(annotated, "id", "left_semi")


def label_accuracy(spark: SparkSession, d: str) -> DataFrame:
    labelled = labelled_posts(_annotated(spark, d), tb.lang_profiles(spark, d), tb.lexicon(spark, d))
    return A.label_accuracy(labelled, tb.annotations(spark, d))


def learned_sentiment_classifier(spark: SparkSession, d: str) -> DataFrame:
    """Train the sentiment model on agreeing human labels, save it, reload it and label every post."""
    labelled = materialize(_labelled(spark, d))
    path = run_folder(spark, "sentiment_model")
    L.train_sentiment(labelled, tb.annotations(spark, d)).write().overwrite().save(path)
    return L.predict_sentiment(PipelineModel.load(path), labelled)


def _tagged_texts(posts: DataFrame, spark: SparkSession, d: str) -> DataFrame:
    """The distinct (id, text) with the language by the word lists, as the language model takes them."""
    return tag_language(posts.select("id", "text").distinct(), tb.lang_profiles(spark, d), out="detected")


def _language_model(spark: SparkSession, d: str) -> PipelineModel:
    """The character n-gram language model, trained from the annotated posts, saved and reloaded."""
    path = run_folder(spark, "language_model")
    L.train_language(_tagged_texts(_annotated(spark, d), spark, d), tb.annotations(spark, d)).write().overwrite().save(path)
    return PipelineModel.load(path)


def learned_language_identifier(spark: SparkSession, d: str) -> DataFrame:
    """Train the language model and tag every distinct (id, text)."""
    texts = _tagged_texts(tb.posts(spark, d), spark, d)
    return L.predict_language(_language_model(spark, d), texts).select("id", "text", "lang")


def labelled_posts_learned_language(spark: SparkSession, d: str) -> DataFrame:
    """Labelled posts that the learned model calls English, so that short ones are kept; stored by date."""
    kept = tag_language(P.drop_reposts(tb.posts(spark, d)), tb.lang_profiles(spark, d), out="detected")
    english = P.dedup_posts(L.predict_language(_language_model(spark, d), kept).where("lang = 'en'"))
    path = run_folder(spark, "labelled_posts")
    write_labelled_posts(label_posts(english, tb.lexicon(spark, d)).select(*LABELLED_COLUMNS), path)
    return read_labelled_posts(spark, path)


def language_accuracy(spark: SparkSession, d: str) -> DataFrame:
    return A.language_accuracy(tag_language(_annotated(spark, d), tb.lang_profiles(spark, d)), tb.annotations(spark, d))
