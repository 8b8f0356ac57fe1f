"""Hand-worked cases for cleaning, language, sentiment, relational steps and statistics."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators import engagement as E
from postpulse.operators import market as M
from postpulse.operators import prepare as P
from postpulse.operators import stats as ST
from postpulse.operators import trend as TR
from postpulse.operators.crawl import template_accounts
from postpulse.operators.language import detect_language
from postpulse.operators.sentiment import label_sentiment, score_polarity

CLEANING = [
    ("Up \U0001F680 now! https://t.co/x", "Up  now! "),
    ("@bob #coin isn't $5,000.50", "bob coin isnt 5,000.50"),
    ("café 比特币 привет", "café  привет"),
    ("HTTP://A.COM/x", "HTTPA.COMx"),
    ("awww.so cute", "a cute"),
    ("ht\U0001F680tp://a.b c", " c"),
    (":) -5%", " 5"),
    ("\U0001F680", ""),
    ("line\nbreak\ttab", "line\nbreak\ttab"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in CLEANING] + [(None,)], "text string")
    got = [r[0] for r in df.select(T.clean_text(F.col("text"))).collect()]
    assert got == [b for _, b in CLEANING] + [None]


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([(a,) for a, _ in CLEANING], "text string").select(T.clean_text(F.col("text")).alias("t"))
    again = df.select(F.col("t"), T.clean_text(F.col("t")).alias("t2")).collect()
    assert all(r.t == r.t2 for r in again)


PROFILES = {
    "de": "der die und den von zu das mit sich auf",
    "en": "the of and to is that it for was with",
    "es": "el y los se del las por con su una",
    "fr": "le et les du une pour est qui par dans",
}


@pytest.fixture(scope="module")
def profiles(spark):
    return spark.createDataFrame([(lang, w) for lang, ws in PROFILES.items() for w in ws.split()], "lang string, word string")


def test_language_cases(spark, profiles):
    texts = [None, "", "123", "der the", "The cat and THE dog", "le chat et les chiens", "Die Katze und der Hund"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: r.lang for r in detect_language(df, profiles).collect()}
    assert [got[i] for i in range(len(texts))] == ["unknown", "unknown", "unknown", "de", "en", "fr", "de"]


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [("good", "polarity", "0.60"), ("great", "polarity", "0.80"), ("bad", "polarity", "-0.60"),
            ("very", "intensifier", "1.20"), ("not", "negator", "-0.50")]
    return spark.createDataFrame([(w, k, Decimal(v)) for w, k, v in rows], "word string, kind string, value decimal(4,2)")


SENTIMENT = [("good", 0.6, 1), ("very good!", 0.9, 1), ("very great!", 1.0, 1), ("not bad", 0.3, 1),
             ("not very good", -0.36, 0), ("good bad", 0.0, 2), ("", 0.0, 2), ("GOOD", 0.6, 1), (None, 0.0, 2)]


def test_sentiment_cases(spark, lexicon):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(SENTIMENT)], "id int, text string")
    got = {r.id: r for r in label_sentiment(score_polarity(df, lexicon)).collect()}
    for i, (_, pol, label) in enumerate(SENTIMENT):
        assert got[i].polarity == pytest.approx(pol, abs=1e-12)
        assert got[i].sentiment_label == label
    assert got[5].polarity == 0.0


POST_SCHEMA = "id bigint, author string, posted_at string, replies bigint, likes bigint, retweets bigint, text string, ingested_at timestamp"


def test_reposts(spark):
    df = spark.createDataFrame([(t,) for t in ["RT @a", "RTX", "rt a", " RT a", None, ""]], "text string")
    assert sorted(r.text for r in P.drop_reposts(df).collect()) == ["", " RT a", "rt a"]


def test_dedup_latest_crawl_then_non_null_likes(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    rows = [(7, "a", "p", 0, 1, 0, "old", t1), (7, "a", "p", 0, None, 0, "new", t2), (7, "a", "p", 0, 5, 0, "new", t2),
            (8, None, "p", 0, None, 0, "x", t1)]
    out = {r.id: r for r in P.dedup_posts(spark.createDataFrame(rows, POST_SCHEMA)).collect()}
    assert out[7].likes == 5 and out[7].text == "new"
    assert out[8].author is None
    counts = P.duplicate_counts(spark.createDataFrame(rows, POST_SCHEMA)).collect()
    assert sorted((r.author or "", r.id, r["count"]) for r in counts) == [("", 8, 1), ("a", 7, 3)]


def _labelled(spark, rows):
    return spark.createDataFrame(rows, "id bigint, date date, sentiment_label int")


def test_encoding_codes_and_signed(spark):
    d1, d2 = dt.date(2015, 1, 1), dt.date(2015, 1, 2)
    df = _labelled(spark, [(1, d1, 1), (2, d1, 1), (3, d2, 0), (4, d2, 2)])
    got = {r.date: r for r in M.daily_sentiment_mean(df).collect()}
    assert (got[d1].sent_avg, got[d2].sent_avg) == (1.0, 1.0)
    assert (got[d1].sent_signed, got[d2].sent_signed) == (1.0, -0.5)


def test_lag_skips_gaps_and_warmup(spark):
    daily = spark.createDataFrame(
        [(dt.date(2015, 1, 1), 1.0), (dt.date(2015, 1, 2), 2.0), (dt.date(2015, 1, 5), 0.5)], "date date, sent_avg double"
    )
    prices = spark.createDataFrame(
        [(dt.date(2015, 1, 1), 1.0, 1.0), (dt.date(2015, 1, 5), 1.0, 2.0)], "date date, open double, close double"
    )
    joined = M.drop_warmup(M.join_sentiment_price(M.sentiment_change(daily), prices)).collect()
    assert len(joined) == 1 and joined[0].date == dt.date(2015, 1, 5)
    assert joined[0].var_sent == pytest.approx(-1.5)


def test_peaks_keep_ties_and_absent_labels(spark):
    days = [dt.date(2015, 1, d) for d in (1, 2, 3)]
    trend = spark.createDataFrame([(d, 0, p, 0) for d, p in zip(days, (3, 1, 3))],
                                  "date date, negative bigint, positive bigint, neutral bigint")
    peaks = {r.sentiment_label: r.peak for r in TR.peak_counts(trend).collect()}
    assert peaks == {0: 0, 1: 3, 2: 0}
    top = sorted(r.date for r in TR.peak_days(trend).collect() if r.sentiment_label == 1)
    assert top == [days[0], days[2]]


def _classes(spark, values, label=1):
    return spark.createDataFrame([(i, label, v, v, v) for i, v in enumerate(values)],
                                 "id bigint, sentiment_label int, likes bigint, replies bigint, retweets bigint")


VALUES = [0, 0, 0, 0, 1, 2, 4, 100]


def test_summary_and_quantiles(spark):
    rep = {(r.metric, r.stat): r.value for r in E.engagement_report(_classes(spark, VALUES)).collect() if r.sentiment_label == 1}
    assert rep[("likes", "mean")] == pytest.approx(13.375)
    assert rep[("likes", "std")] == pytest.approx(35.030344, abs=1e-6)
    qs = [rep[("likes", q)] for q in ("q25", "q50", "q75", "q90", "q95", "q99")]
    assert qs == pytest.approx([0, 0.5, 2.5, 32.8, 66.4, 93.28])
    empty = {(r.metric, r.stat): r.value for r in E.engagement_report(_classes(spark, VALUES)).collect() if r.sentiment_label == 0}
    assert empty[("likes", "count")] == 0 and empty[("likes", "mean")] is None


def test_box_whiskers_and_outliers(spark):
    box = [r for r in E.engagement_box_stats(_classes(spark, VALUES)).collect() if r.metric == "likes"][0]
    assert (box.lower_whisker, box.upper_whisker, box.outliers) == (0, 4, 1)
    out = E.engagement_outliers(_classes(spark, VALUES)).filter("metric = 'likes'").collect()
    assert [r.value for r in out] == [100]


def test_zero_iqr_makes_every_nonzero_value_an_outlier(spark):
    box = [r for r in E.engagement_box_stats(_classes(spark, [0] * 10 + [1, 3])).collect() if r.metric == "replies"][0]
    assert (box.q1, box.q3, box.outliers) == (0, 0, 2)


def test_density_formula(spark):
    dens = E.engagement_density(_classes(spark, [1, 10, 100])).filter("metric = 'likes'").orderBy("point").collect()
    assert len(dens) == 200
    assert dens[0].z == pytest.approx(-1.204112, abs=1e-6) and dens[-1].z == pytest.approx(3.204112, abs=1e-6)
    z = np.log10([1, 10, 100])
    h = 0.5 * np.std(z, ddof=1) * 3 ** -0.2
    assert h == pytest.approx(0.401371, abs=1e-6)
    f = lambda g: float(np.sum(np.exp(-0.5 * ((g - z) / h) ** 2) / math.sqrt(2 * math.pi)) / (3 * h))
    for r in dens[::37]:
        assert r.density == pytest.approx(f(r.z), rel=1e-6)


def test_constant_class_gives_no_density(spark):
    assert E.engagement_density(_classes(spark, [5, 5, 5])).count() == 0


def test_kendall_and_fit(spark):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip([1, 2, 2, 3, 4, 5], [2, 1, 3, 3, 5, 4])], "x double, y double")
    tau = ST.kendall_tau(df, "x", "y").collect()[0]
    assert tau.n == 6 and tau.tau == pytest.approx(9 / 14)
    scaled = ST.minmax_scale(df, ["x", "y"])
    fit = ST.linear_fit(scaled, "x_norm", "y_norm").collect()[0]
    assert (fit.slope, fit.intercept) == (pytest.approx(0.738462, abs=1e-6), pytest.approx(0.161538, abs=1e-6))


def test_log_return(spark):
    prices = spark.createDataFrame([(dt.date(2015, 1, 1), 100.0, 110.0), (dt.date(2015, 1, 2), 0.0, 1.0),
                                    (dt.date(2015, 1, 3), 1.0, None)], "date date, open double, close double")
    got = [r.var_price for r in M.log_return(prices).orderBy("date").collect()]
    assert got[0] == pytest.approx(0.095310, abs=1e-6) and got[1] is None and got[2] is None


def _brute_tau(x, y):
    n = len(x)
    s = tx = ty = 0
    for i in range(n):
        for j in range(i + 1, n):
            s += np.sign(x[i] - x[j]) * np.sign(y[i] - y[j])
            tx += x[i] == x[j]
            ty += y[i] == y[j]
    n0 = n * (n - 1) / 2
    if len(set(x)) < 2 or len(set(y)) < 2:
        return None
    return s / math.sqrt((n0 - tx) * (n0 - ty))


def test_bucketed_kendall_equals_all_pairs(spark):
    rng = np.random.default_rng(7)
    rows = []
    expect = {}
    for g in range(6):
        n = int(rng.integers(2, 120))
        x = rng.integers(0, 1 + int(rng.integers(1, 15)), n).astype(float)
        y = (x * rng.choice([-1, 1]) + rng.integers(0, 6, n)).astype(float)
        if g == 5:
            y = np.full(n, 3.0)
        rows += [(g, float(a), float(b)) for a, b in zip(x, y)]
        expect[g] = _brute_tau(list(x), list(y))
    df = spark.createDataFrame(rows, "g int, x double, y double").repartition(5)
    got = {r.g: r.tau for r in ST.kendall_tau(df, "x", "y", keys=["g"]).collect()}
    for g, want in expect.items():
        assert (got[g] is None) == (want is None)
        if want is not None:
            assert got[g] == pytest.approx(want, abs=1e-12)


def test_kendall_matrix_is_symmetric_with_unit_diagonal(spark):
    df = spark.createDataFrame([(float(i % 7), float((i * 3) % 11)) for i in range(40)], "a double, b double")
    m = {(r.col_x, r.col_y): r.tau for r in ST.kendall_matrix(df, ["a", "b"]).collect()}
    assert m[("a", "a")] == 1.0 and m[("b", "b")] == 1.0
    assert m[("a", "b")] == pytest.approx(m[("b", "a")])


def _brute_tau_b(xs, ys):
    s = tx = ty = 0
    n = len(xs)
    for i in range(n):
        for j in range(i + 1, n):
            dx, dy = xs[i] - xs[j], ys[i] - ys[j]
            if dx == 0 and dy == 0:
                tx += 1
                ty += 1
            elif dx == 0:
                tx += 1
            elif dy == 0:
                ty += 1
            else:
                s += 1 if dx * dy > 0 else -1
    pairs = n * (n - 1) / 2
    return s / math.sqrt((pairs - tx) * (pairs - ty))


def test_poisson_weights_have_unit_mean(spark):
    u = F.pmod(F.xxhash64(F.lit(3), F.col("id")), F.lit(1 << 53)).cast("double") / float(1 << 53)
    df = spark.range(200_000).select(ST.poisson_weight(u).alias("w"))
    mean, var = df.agg(F.mean("w"), F.var_samp("w")).first()
    assert abs(mean - 1.0) < 0.01 and abs(var - 1.0) < 0.02


def test_bootstrap_replicates_match_weighted_brute_force(spark):
    rng = np.random.default_rng(5)
    xs = [float(v) for v in rng.integers(-3, 4, 40)]
    ys = [float(round(x + v, 1)) for x, v in zip(xs, rng.normal(0, 2, 40))]
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    df = spark.createDataFrame(list(zip(days, xs, ys)), "date date, x double, y double")
    out = ST.bootstrap_tau(df, "x", "y", replicates=50).first()
    assert out["n"] == 40 and math.isclose(out["tau"], _brute_tau_b(xs, ys), rel_tol=1e-9)
    assert out["replicates"] == 50 and out["tau_lo"] <= out["tau"] <= out["tau_hi"]
    # One replicate recomputed by repeating each point as often as its weight says.
    h = F.xxhash64(F.lit(17), F.lit(7), F.col("date"))
    w = ST.poisson_weight(F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    weights = [r[0] for r in df.orderBy("date").select(w).collect()]
    rx = [x for x, k in zip(xs, weights) for _ in range(k)]
    ry = [y for y, k in zip(ys, weights) for _ in range(k)]
    pts = df.withColumn("w", w).withColumn("replicate", F.lit(7))
    got = ST.kendall_tau(pts.filter("w > 0"), "x", "y", keys=["replicate"], weight="w").first()
    assert got["n"] == len(rx) and math.isclose(got["tau"], _brute_tau_b(rx, ry), rel_tol=1e-9)


def test_template_accounts(spark):
    # Posts made up for the test: a ticker that changes only numbers, a person, a repost and a post without author.
    rows = [(i, "ticker", f"BTC at {i}.5 USD @user_{i} https://x.y/{i}") for i in range(20)]
    rows += [(100, "person", "b"), (101, "person", "a"), (102, "person", "42!"), (103, "person", "RT a"), (104, None, "a"), (105, "person", None)]
    posts = spark.createDataFrame(rows, "id long, author string, text string").selectExpr(
        "*", "'2021-01-01' AS posted_at", "0L AS replies", "0L AS likes", "0L AS retweets", "timestamp'2021-01-02' AS ingested_at"
    )
    found = {r.author: tuple(r)[1:] for r in template_accounts(posts).collect()}
    assert found == {"ticker": (20, 1, "btc at usd", 20, True), "person": (3, 3, "", 1, False)}
