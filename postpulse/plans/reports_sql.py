"""Reference SQL (DuckDB dialect) for the report jobs, written from their plain definitions.

Each constant states what one report returns over the raw tables registered
as views under their own names. The statistics use the all-pairs and
all-rows definitions (Kendall over every pair of days, densities over every
value), not the scalable forms of the operators, so comparing the two checks
the operators. Doubles are compared after rounding.
"""

from postpulse.plans.labelled_oracle import (
    CALENDAR_DATE_SQL,
    CLEAN_TEXT_SQL,
    DETECTED_LANGUAGE_SQL,
    LABELLED_POSTS_SQL,
    LATEST_CRAWL_ORDER_SQL,
    POLARITY_SQL,
    with_labelled,
)

WS_CLASS = "\\p{Z}\\x{09}-\\x{0D}\\x{1C}-\\x{1F}\\x{85}"

STRIP_EMOJI_SQL = (
    "SELECT id, ingested_at, regexp_replace(text, "
    "'[\\x{200D}\\x{205A}\\x{231A}\\x{23CF}\\x{23E9}\\x{24C2}-\\x{10FFFF}]', '', 'g') AS text FROM posts"
)
STRIP_URLS_SQL = (
    "SELECT id, ingested_at, regexp_replace(text, '(?:https?://|www\\.)[^" + WS_CLASS + "]*', '', 'g') AS text FROM posts"
)
STRIP_SPECIAL_SQL = (
    "SELECT id, ingested_at, regexp_replace(text, '[^\\p{L}\\p{N}_" + WS_CLASS + ".,?!]', '', 'g') AS text FROM posts"
)
CLEAN_TEXT_QUERY_SQL = "SELECT id, ingested_at, " + CLEAN_TEXT_SQL.format(col="text") + " AS text FROM posts"
CALENDAR_DATE_QUERY_SQL = (
    "SELECT id, ingested_at, posted_at, " + CALENDAR_DATE_SQL.format(col="posted_at") + " AS date FROM posts"
)
MISSING_TEXT_SQL = "SELECT * FROM posts WHERE text IS NULL"
DROP_REPOSTS_SQL = "SELECT * FROM posts WHERE text IS NOT NULL AND NOT starts_with(text, 'RT')"
DETECT_LANGUAGE_SQL = "SELECT id, ingested_at, lang FROM (" + DETECTED_LANGUAGE_SQL + ")"
KEEP_LANGUAGE_SQL = "SELECT id, ingested_at, text FROM (" + DETECTED_LANGUAGE_SQL + ") WHERE lang = 'en'"
LANGUAGE_COUNTS_SQL = "SELECT lang, count(*) AS count FROM (" + DETECTED_LANGUAGE_SQL + ") GROUP BY lang"

_CLEANED_ROWS = (
    "WITH cleaned AS (SELECT *, row_number() OVER () AS rid, " + CLEAN_TEXT_SQL.format(col="text") + " AS clean FROM posts),\n"
    "scored AS (" + POLARITY_SQL + ")\n"
)
SCORE_POLARITY_SQL = _CLEANED_ROWS + "SELECT c.id, c.ingested_at, s.polarity FROM cleaned c JOIN scored s USING (rid)"
LABEL_SENTIMENT_SQL = (
    _CLEANED_ROWS
    + "SELECT c.id, c.ingested_at, s.polarity, CASE WHEN s.polarity > 0 THEN 1 WHEN s.polarity < 0 THEN 0 ELSE 2 END"
    " AS sentiment_label FROM cleaned c JOIN scored s USING (rid)"
)

_DEDUP_INPUT = (
    "(SELECT id, author, posted_at, replies, likes, retweets, text, ingested_at FROM (" + DETECTED_LANGUAGE_SQL + ")"
    " WHERE text IS NOT NULL AND NOT starts_with(text, 'RT') AND lang = 'en')"
)
DEDUP_POSTS_SQL = (
    "SELECT * FROM " + _DEDUP_INPUT + " QUALIFY row_number() OVER (PARTITION BY id ORDER BY " + LATEST_CRAWL_ORDER_SQL + ") = 1"
)
DUPLICATE_COUNTS_SQL = "SELECT author, id, count(*) AS count FROM " + _DEDUP_INPUT + " GROUP BY author, id"
TOP_DUPLICATE_POSTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, author ASC NULLS FIRST, id) AS INTEGER) AS rank, author, id, count"
    " FROM (" + DUPLICATE_COUNTS_SQL + ") ORDER BY count DESC, author ASC NULLS FIRST, id LIMIT 20"
)

PREPARE_LABELLED_POSTS_SQL = LABELLED_POSTS_SQL
SENTIMENT_COUNTS_SQL = with_labelled("SELECT sentiment_label, count(*) AS count FROM labelled GROUP BY 1")
SENTIMENT_SUBSET_SQL = with_labelled(
    "SELECT id, date, sentiment_label, likes, replies, retweets FROM labelled WHERE sentiment_label = 1"
)
DAILY_SENTIMENT_COUNTS_SQL = with_labelled(
    "SELECT date, sentiment_label, count(*) AS count FROM labelled WHERE date IS NOT NULL GROUP BY 1, 2"
)
_TREND = (
    "SELECT date, count(*) FILTER (WHERE sentiment_label = 0) AS negative,"
    " count(*) FILTER (WHERE sentiment_label = 1) AS positive,"
    " count(*) FILTER (WHERE sentiment_label = 2) AS neutral FROM labelled WHERE date IS NOT NULL GROUP BY date"
)
DAILY_SENTIMENT_TREND_SQL = with_labelled(_TREND)
PEAK_COUNTS_SQL = with_labelled(
    "SELECT * FROM (SELECT 0 AS sentiment_label, max(negative) AS peak FROM (" + _TREND + ")"
    " UNION ALL SELECT 1, max(positive) FROM (" + _TREND + ") UNION ALL SELECT 2, max(neutral) FROM (" + _TREND + "))"
    " WHERE peak IS NOT NULL"
)
PEAK_DAYS_SQL = with_labelled(
    "SELECT sentiment_label, date, count FROM (SELECT sentiment_label, date, count,"
    " max(count) OVER (PARTITION BY sentiment_label) AS peak FROM ("
    " SELECT 0 AS sentiment_label, date, negative AS count FROM (" + _TREND + ")"
    " UNION ALL SELECT 1, date, positive FROM (" + _TREND + ") UNION ALL SELECT 2, date, neutral FROM (" + _TREND + ")))"
    " WHERE count = peak"
)
MONTHLY_SENTIMENT_SHARE_SQL = with_labelled(
    "SELECT date_trunc('month', date)::DATE AS month, count(*) AS posts,"
    " count(*) FILTER (WHERE sentiment_label = 0) AS negative, count(*) FILTER (WHERE sentiment_label = 1) AS positive,"
    " count(*) FILTER (WHERE sentiment_label = 2) AS neutral,"
    " count(*) FILTER (WHERE sentiment_label = 1) / count(*) AS positive_share,"
    " count(*) FILTER (WHERE sentiment_label = 0) / count(*) AS negative_share"
    " FROM labelled WHERE date IS NOT NULL GROUP BY 1"
)
ROLLING_SENTIMENT_WEEK_SQL = with_labelled(
    "SELECT a.date, sum(b.negative) AS negative_7d, sum(b.positive) AS positive_7d, sum(b.neutral) AS neutral_7d,"
    " sum(b.negative + b.positive + b.neutral) AS posts_7d,"
    " sum(b.positive) / sum(b.negative + b.positive + b.neutral) AS positive_share_7d"
    " FROM (" + _TREND + ") a JOIN (" + _TREND + ") b ON b.date BETWEEN a.date - 6 AND a.date GROUP BY a.date"
)
DAILY_LANGUAGE_COUNTS_SQL = (
    "SELECT " + CALENDAR_DATE_SQL.format(col="posted_at") + " AS date, lang, count(DISTINCT id) AS posts"
    " FROM (" + DETECTED_LANGUAGE_SQL + ") WHERE " + CALENDAR_DATE_SQL.format(col="posted_at") + " IS NOT NULL GROUP BY 1, 2"
)

_CLASSES = "(SELECT id, sentiment_label, likes, replies, retweets FROM labelled WHERE sentiment_label IN (0, 1))"
_VALUES = (
    "(SELECT id, sentiment_label, 'likes' AS metric, likes AS value FROM " + _CLASSES + " c1"
    " UNION ALL SELECT id, sentiment_label, 'replies', replies FROM " + _CLASSES + " c2"
    " UNION ALL SELECT id, sentiment_label, 'retweets', retweets FROM " + _CLASSES + " c3)"
)
COMBINE_CLASSES_SQL = with_labelled("SELECT * FROM " + _CLASSES)
ENGAGED_POSTS_SQL = with_labelled(
    "SELECT id, sentiment_label, metric, value FROM " + _VALUES + " WHERE metric <> 'retweets' AND value > 0"
)
ENGAGEMENT_REPORT_SQL = with_labelled(
    "SELECT g.sentiment_label, g.metric, s.stat, s.value FROM"
    " (SELECT * FROM (VALUES (0), (1)) l(sentiment_label), (VALUES ('likes'), ('replies'), ('retweets')) m(metric)) g"
    " LEFT JOIN (SELECT sentiment_label, metric, unnest([{'stat': 'count', 'value': CAST(count(value) AS DOUBLE)},"
    " {'stat': 'mean', 'value': avg(value)}, {'stat': 'std', 'value': stddev_samp(value)},"
    " {'stat': 'min', 'value': CAST(min(value) AS DOUBLE)}, {'stat': 'max', 'value': CAST(max(value) AS DOUBLE)},"
    " {'stat': 'q25', 'value': quantile_cont(value, 0.25)}, {'stat': 'q50', 'value': quantile_cont(value, 0.5)},"
    " {'stat': 'q75', 'value': quantile_cont(value, 0.75)}, {'stat': 'q90', 'value': quantile_cont(value, 0.9)},"
    " {'stat': 'q95', 'value': quantile_cont(value, 0.95)}, {'stat': 'q99', 'value': quantile_cont(value, 0.99)}], recursive := true)"
    " FROM " + _VALUES + " WHERE value IS NOT NULL GROUP BY 1, 2) s USING (sentiment_label, metric)"
)
_BOX = (
    "(SELECT metric, sentiment_label, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,"
    " quantile_cont(value, 0.75) AS q3 FROM " + _VALUES + " WHERE metric <> 'retweets' AND value IS NOT NULL GROUP BY 1, 2)"
)
_WHISKERS = (
    "(SELECT b.metric, b.sentiment_label, b.n, b.q1, b.median, b.q3,"
    " least(min(v.value) FILTER (WHERE v.value >= b.q1 - 1.5 * (b.q3 - b.q1)), b.q1) AS lower_whisker,"
    " greatest(max(v.value) FILTER (WHERE v.value <= b.q3 + 1.5 * (b.q3 - b.q1)), b.q3) AS upper_whisker"
    " FROM " + _BOX + " b JOIN " + _VALUES + " v USING (metric, sentiment_label) WHERE v.value IS NOT NULL"
    " GROUP BY b.metric, b.sentiment_label, b.n, b.q1, b.median, b.q3)"
)
ENGAGEMENT_BOX_STATS_SQL = with_labelled(
    "SELECT w.metric, w.sentiment_label, w.n, w.q1, w.median, w.q3, CAST(w.lower_whisker AS DOUBLE) AS lower_whisker,"
    " CAST(w.upper_whisker AS DOUBLE) AS upper_whisker,"
    " count(*) FILTER (WHERE v.value < w.lower_whisker OR v.value > w.upper_whisker) AS outliers"
    " FROM " + _WHISKERS + " w JOIN " + _VALUES + " v USING (metric, sentiment_label) WHERE v.value IS NOT NULL"
    " GROUP BY w.metric, w.sentiment_label, w.n, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker"
)
ENGAGEMENT_OUTLIERS_SQL = with_labelled(
    "SELECT v.id, v.metric, v.sentiment_label, v.value FROM " + _WHISKERS + " w JOIN " + _VALUES
    + " v USING (metric, sentiment_label) WHERE v.value < w.lower_whisker OR v.value > w.upper_whisker"
)
ENGAGEMENT_DENSITY_SQL = with_labelled(
    "SELECT metric, sentiment_label, point, g AS z, sum(exp(-0.5 * ((g - z) / h) * ((g - z) / h)) / sqrt(2 * pi())) / (nn * h) AS density"
    " FROM (SELECT s.*, p.point, s.lo + p.point * (s.hi - s.lo) / 199 AS g FROM ("
    "   SELECT metric, sentiment_label, n, nn, h, zmin - 3 * h AS lo, zmax + 3 * h AS hi FROM ("
    "     SELECT metric, sentiment_label, count(*) AS n, sum(count(*)) OVER (PARTITION BY metric) AS nn,"
    "       0.5 * stddev_samp(log10(value)) * pow(count(*), -0.2) AS h, min(log10(value)) AS zmin, max(log10(value)) AS zmax"
    "     FROM " + _VALUES + " WHERE metric <> 'retweets' AND value > 0 GROUP BY 1, 2)"
    "   WHERE n >= 2 AND h > 0) s, (SELECT unnest(range(200)) AS point) p) grid"
    " JOIN (SELECT metric, sentiment_label, log10(value) AS z FROM " + _VALUES + " WHERE value > 0) v USING (metric, sentiment_label)"
    " GROUP BY metric, sentiment_label, point, g, nn, h"
)

LOG_RETURN_SQL = (
    "SELECT date, open, close, CASE WHEN open > 0 AND close > 0 THEN ln(close) - ln(open) END AS var_price FROM prices"
)
DATE_RANGE_SQL = with_labelled(
    "SELECT 'posts' AS source, id, date FROM labelled WHERE date BETWEEN DATE '2014-09-17' AND DATE '2019-05-27'"
    " UNION ALL SELECT 'prices', NULL, date FROM prices WHERE date BETWEEN DATE '2014-09-17' AND DATE '2019-05-27'"
)
_MEAN = (
    "(SELECT date, count(*) AS n, avg(sentiment_label) AS sent_avg,"
    " avg(CASE sentiment_label WHEN 1 THEN 1.0 WHEN 0 THEN -1.0 ELSE 0.0 END) AS sent_signed FROM labelled"
    " WHERE date BETWEEN DATE '2014-09-17' AND DATE '2019-05-27' GROUP BY date)"
)
DAILY_SENTIMENT_MEAN_SQL = with_labelled("SELECT * FROM " + _MEAN)


def _change(value: str) -> str:
    return (
        "(SELECT date, " + value + " AS sent_avg, lag(" + value + ") OVER (ORDER BY date) AS prec_value,"
        " " + value + " - lag(" + value + ") OVER (ORDER BY date) AS var_sent FROM " + _MEAN + ")"
    )


SENTIMENT_CHANGE_SQL = with_labelled("SELECT * FROM " + _change("sent_avg"))
DROP_WARMUP_SQL = with_labelled("SELECT * FROM " + _change("sent_avg") + " WHERE var_sent IS NOT NULL")


def _joined(value: str) -> str:
    return (
        "(SELECT c.date, c.sent_avg, c.prec_value, c.var_sent, p.open, p.close, p.var_price FROM " + _change(value)
        + " c JOIN (" + LOG_RETURN_SQL + ") p ON p.date = c.date)"
    )


JOIN_SENTIMENT_PRICE_SQL = with_labelled("SELECT * FROM " + _joined("sent_avg"))


def _scaled(value: str) -> str:
    j = "(SELECT * FROM " + _joined(value) + " WHERE var_sent IS NOT NULL)"
    return (
        "(SELECT date, var_sent, var_price,"
        " CASE WHEN var_sent IS NULL THEN NULL WHEN max(var_sent) OVER () = min(var_sent) OVER () THEN 0.0"
        "   ELSE (var_sent - min(var_sent) OVER ()) / (max(var_sent) OVER () - min(var_sent) OVER ()) END AS var_sent_norm,"
        " CASE WHEN var_price IS NULL THEN NULL WHEN max(var_price) OVER () = min(var_price) OVER () THEN 0.0"
        "   ELSE (var_price - min(var_price) OVER ()) / (max(var_price) OVER () - min(var_price) OVER ()) END AS var_price_norm"
        " FROM " + j + ")"
    )


MINMAX_SCALE_SQL = with_labelled("SELECT * FROM " + _scaled("sent_avg"))
_FIT = (
    "count(*) FILTER (WHERE var_sent_norm IS NOT NULL AND var_price_norm IS NOT NULL) AS n,"
    " CASE WHEN var_pop(var_sent_norm) FILTER (WHERE var_price_norm IS NOT NULL) > 0"
    "   THEN regr_slope(var_price_norm, var_sent_norm) END AS slope,"
    " CASE WHEN var_pop(var_sent_norm) FILTER (WHERE var_price_norm IS NOT NULL) > 0"
    "   THEN regr_intercept(var_price_norm, var_sent_norm) END AS intercept"
)
LINEAR_FIT_SQL = with_labelled("SELECT " + _FIT + " FROM " + _scaled("sent_avg"))


def _tau(rows: str, x: str, y: str, keys: str = "") -> str:
    """All-pairs tau-b over ``rows`` with rounded non-NULL ``x``, ``y`` and optional key columns."""
    k = (keys + ", ") if keys else ""
    on = " AND ".join(f"a.{c.strip()} = b.{c.strip()}" for c in keys.split(",")) if keys else "TRUE"
    pts = f"(SELECT {k}row_number() OVER () AS rid, round({x}, 12) AS x, round({y}, 12) AS y FROM {rows} WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    ka = ", ".join(f"a.{c.strip()}" for c in keys.split(",")) + ", " if keys else ""
    return (
        f"(SELECT {ka}count(*) AS pairs, sum(sign(a.x - b.x) * sign(a.y - b.y)) AS s,"
        " count(*) FILTER (WHERE a.x = b.x) AS tx, count(*) FILTER (WHERE a.y = b.y) AS ty"
        f" FROM {pts} a JOIN {pts} b ON {on} AND a.rid < b.rid GROUP BY ALL)"
    ), pts


def _tau_select(rows: str, x: str, y: str, keys: str = "") -> str:
    pairs, pts = _tau(rows, x, y, keys)
    k = (keys + ", ") if keys else ""
    using = f" USING ({keys})" if keys else " ON TRUE"
    return (
        f"(SELECT {k}CAST(n.n AS BIGINT) AS n, CASE WHEN n.n >= 2 AND n.nx > 1 AND n.ny > 1 THEN"
        " p.s / sqrt((p.pairs - p.tx) * (p.pairs - p.ty)) END AS tau"
        f" FROM (SELECT {k}count(*) AS n, count(DISTINCT x) AS nx, count(DISTINCT y) AS ny FROM {pts} GROUP BY ALL) n"
        f" LEFT JOIN {pairs} p{using})"
    )


KENDALL_MATRIX_SQL = with_labelled(
    "SELECT 'var_sent' AS col_x, 'var_price' AS col_y, tau, n FROM " + _tau_select(_joined("sent_avg"), "var_sent", "var_price")
    + " UNION ALL SELECT 'var_price', 'var_sent', tau, n FROM " + _tau_select(_joined("sent_avg"), "var_sent", "var_price")
    + " UNION ALL SELECT 'var_sent', 'var_sent', CASE WHEN count(*) >= 2 AND count(DISTINCT round(var_sent, 12)) > 1 THEN 1.0 END,"
    " count(*) FROM " + _joined("sent_avg") + " WHERE var_sent IS NOT NULL"
    + " UNION ALL SELECT 'var_price', 'var_price', CASE WHEN count(*) >= 2 AND count(DISTINCT round(var_price, 12)) > 1 THEN 1.0 END,"
    " count(*) FROM " + _joined("sent_avg") + " WHERE var_sent IS NOT NULL AND var_price IS NOT NULL"
)


def _association(value: str) -> str:
    return with_labelled(
        "SELECT t.n, t.tau, f.slope, f.intercept FROM "
        + _tau_select(_joined(value), "var_sent", "var_price") + " t, (SELECT " + _FIT + " FROM " + _scaled(value) + ") f"
    )


SENTIMENT_PRICE_ASSOCIATION_SQL = _association("sent_avg")
ASSOCIATION_SIGNED_SQL = _association("sent_signed")
_LAGGED_ROWS = (
    "(SELECT l.lag, c.var_sent, p.var_price FROM " + _change("sent_avg") + " c CROSS JOIN (SELECT unnest(range(-3, 4)) AS lag) l"
    " JOIN (" + LOG_RETURN_SQL + ") p ON p.date = c.date + CAST(l.lag AS INTEGER) WHERE c.var_sent IS NOT NULL)"
)
LAGGED_ASSOCIATION_SQL = with_labelled(
    "SELECT CAST(lag AS INTEGER) AS lag, n, tau FROM " + _tau_select(_LAGGED_ROWS, "var_sent", "var_price", "lag")
)
YEARLY_ASSOCIATION_SQL = with_labelled(
    "SELECT CAST(year AS INTEGER) AS year, n, tau FROM "
    + _tau_select("(SELECT year(date) AS year, * FROM " + _joined("sent_avg") + " WHERE var_sent IS NOT NULL)", "var_sent", "var_price", "year")
)

VALIDATE_POSTS_SQL = (
    "SELECT id, ingested_at, CASE WHEN text IS NULL THEN 'null_text'"
    " WHEN regexp_matches(text, '^[" + WS_CLASS + "]*$') THEN 'empty_text'"
    " WHEN " + CALENDAR_DATE_SQL.format(col="posted_at") + " IS NULL THEN 'bad_posted_at'"
    " WHEN replies IS NULL OR likes IS NULL OR retweets IS NULL OR replies < 0 OR likes < 0 OR retweets < 0 THEN 'bad_counter'"
    " WHEN author IS NULL THEN 'null_author' END AS reason FROM posts WHERE reason IS NOT NULL"
)
VALIDATE_PRICES_SQL = (
    "SELECT date, open, close, CASE WHEN date IS NULL THEN 'null_date'"
    " WHEN count(*) OVER (PARTITION BY date) > 1 THEN 'duplicate_date'"
    " WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0"
    "   THEN 'bad_price'"
    " WHEN high < greatest(open, close) OR low > least(open, close) THEN 'inconsistent_bar' END AS reason"
    " FROM prices QUALIFY reason IS NOT NULL"
)
PRICE_CALENDAR_GAPS_SQL = (
    "SELECT d.date::DATE AS date, CAST(g.nxt - g.date - 1 AS INTEGER) AS gap_days FROM"
    " (SELECT date, lead(date) OVER (ORDER BY date) AS nxt FROM (SELECT DISTINCT date FROM prices WHERE date IS NOT NULL)) g,"
    " LATERAL (SELECT unnest(generate_series(g.date + 1, g.nxt - 1, INTERVAL 1 DAY)) AS date) d WHERE g.nxt - g.date > 1"
)
AUTHOR_POST_COUNTS_SQL = (
    "SELECT author, count(DISTINCT id) AS posts, count(*) AS rows,"
    " count(DISTINCT id) / sum(count(DISTINCT id)) OVER () AS share FROM posts GROUP BY author"
)
_CURRENT = "(SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY " + LATEST_CRAWL_ORDER_SQL + ") = 1)"
REPOST_SHARE_DAILY_SQL = (
    "SELECT " + CALENDAR_DATE_SQL.format(col="posted_at") + " AS date, count(*) AS posts,"
    " count(*) FILTER (WHERE starts_with(text, 'RT')) AS reposts,"
    " count(*) FILTER (WHERE starts_with(text, 'RT')) / count(*) AS share FROM " + _CURRENT
    + " WHERE " + CALENDAR_DATE_SQL.format(col="posted_at") + " IS NOT NULL GROUP BY 1"
)
UPSERT_POST_RECRAWLS_SQL = (
    "SELECT c.id, c.author, c.posted_at, c.replies, c.likes, c.retweets, c.text, v.first_seen, v.last_seen, v.versions"
    " FROM " + _CURRENT + " c JOIN (SELECT id, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,"
    " count(DISTINCT ingested_at) AS versions FROM posts GROUP BY id) v USING (id)"
)
_FIRST_ORDER = (
    "ingested_at ASC, (likes IS NOT NULL) DESC, likes DESC NULLS LAST, replies DESC NULLS LAST, retweets DESC NULLS LAST,"
    " author DESC NULLS LAST, posted_at DESC NULLS LAST, text DESC NULLS LAST"
)
RECRAWL_SUMMARY_SQL = (
    "SELECT f.id, v.crawls, f.likes AS likes_first, l.likes AS likes_last, f.text IS DISTINCT FROM l.text AS text_changed"
    " FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY " + _FIRST_ORDER + ") = 1) f"
    " JOIN " + _CURRENT + " l USING (id)"
    " JOIN (SELECT id, count(DISTINCT ingested_at) AS crawls FROM posts GROUP BY id HAVING count(DISTINCT ingested_at) >= 2) v USING (id)"
)
_UTC = (
    "CASE WHEN regexp_matches(posted_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}$')"
    "   THEN try_strptime(posted_at || '00', '%Y-%m-%d %H:%M:%S%z')"
    " WHEN regexp_matches(posted_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{6}Z$')"
    "   THEN try_strptime(replace(posted_at, 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S.%f%z')"
    " WHEN regexp_matches(posted_at, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$')"
    "   THEN try_strptime(posted_at || ' +0000', '%d/%m/%Y %H:%M %z')"
    " WHEN regexp_matches(posted_at, '^[0-9]+$') THEN to_timestamp(CAST(posted_at AS BIGINT)) END"
)
PARSE_POST_TIMES_SQL = (
    "SELECT id, ingested_at, CASE WHEN posted_utc IS NULL THEN 'invalid'"
    " WHEN regexp_matches(posted_at, '^[0-9]+$') THEN 'epoch' WHEN contains(posted_at, '/') THEN 'dmy'"
    " WHEN contains(posted_at, 'T') THEN 'iso' ELSE 'offset' END AS format, posted_utc,"
    " CAST(floor((epoch_us(ingested_at) - epoch_us(posted_utc)) / 1000000) AS BIGINT) AS delay_seconds"
    " FROM (SELECT *, " + _UTC + " AS posted_utc FROM posts)"
)
LATE_ARRIVAL_REPORT_SQL = (
    "SELECT CAST(timezone('UTC', posted_utc) AS DATE) AS date, count(*) AS posts,"
    " count(*) FILTER (WHERE ingested_at >= timezone('UTC', (CAST(timezone('UTC', posted_utc) AS DATE) + 3)::TIMESTAMP)) AS late,"
    " max(CAST(floor((epoch_us(ingested_at) - epoch_us(posted_utc)) / 1000000) AS BIGINT)) AS max_delay_seconds"
    " FROM (SELECT *, " + _UTC + " AS posted_utc FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY " + _FIRST_ORDER + ") = 1)"
    " WHERE posted_utc IS NOT NULL GROUP BY 1"
)
ANNOTATOR_AGREEMENT_SQL = (
    "SELECT count(*) AS items, CASE WHEN count(*) > 0 THEN avg(CASE WHEN a = b THEN 1.0 ELSE 0.0 END) END AS agreement,"
    " CASE WHEN count(*) > 0 AND pe <> 1 THEN (avg(CASE WHEN a = b THEN 1.0 ELSE 0.0 END) - pe) / (1 - pe) END AS kappa"
    " FROM (SELECT post_id, min(sentiment) AS a, max(sentiment) AS b FROM annotations WHERE sentiment IS NOT NULL"
    "   GROUP BY post_id HAVING count(*) = 2) i,"
    " (SELECT sum(p * p) AS pe FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM ("
    "   SELECT unnest([a, b]) AS s FROM (SELECT post_id, min(sentiment) AS a, max(sentiment) AS b FROM annotations"
    "   WHERE sentiment IS NOT NULL GROUP BY post_id HAVING count(*) = 2)) GROUP BY s)) e GROUP BY pe"
)
LABEL_ACCURACY_SQL = with_labelled(
    "SELECT CASE a.sentiment WHEN -1 THEN 0 WHEN 1 THEN 1 WHEN 0 THEN 2 END AS human, l.sentiment_label AS predicted,"
    " count(*) AS count FROM annotations a JOIN labelled l ON l.id = a.post_id WHERE a.sentiment IS NOT NULL GROUP BY 1, 2"
)
LANGUAGE_ACCURACY_SQL = (
    "SELECT lower(trim(a.lang)) AS annotated, p.lang AS detected, count(*) AS count FROM annotations a"
    " JOIN (SELECT DISTINCT id, author, posted_at, replies, likes, retweets, text, ingested_at, lang FROM ("
    + DETECTED_LANGUAGE_SQL + ")) p ON p.id = a.post_id WHERE a.lang IS NOT NULL GROUP BY 1, 2"
)

_CLASS_VALUES = (
    "(SELECT 'likes' AS metric, author, sentiment_label AS label, likes AS value FROM labelled WHERE sentiment_label < 2 AND likes IS NOT NULL"
    " UNION ALL SELECT 'replies', author, sentiment_label, replies FROM labelled WHERE sentiment_label < 2 AND replies IS NOT NULL)"
)
# Every negative post is compared with every positive one, then with those of its author.
ENGAGEMENT_CLASS_TEST_SQL = with_labelled(
    "SELECT m.metric, coalesce(n.negative, 0) AS n_negative, coalesce(n.positive, 0) AS n_positive, o.p AS prob_negative_higher,"
    " coalesce(w.authors, 0) AS authors, w.author_difference, w.z"
    " FROM (VALUES ('likes'), ('replies')) m(metric)"
    " LEFT JOIN (SELECT metric, count_if(label = 0) AS negative, count_if(label = 1) AS positive FROM " + _CLASS_VALUES + " GROUP BY 1) n USING (metric)"
    " LEFT JOIN (SELECT a.metric, avg(CASE WHEN a.value > b.value THEN 1 WHEN a.value = b.value THEN 0.5 ELSE 0 END) AS p"
    "   FROM " + _CLASS_VALUES + " a JOIN " + _CLASS_VALUES + " b ON a.metric = b.metric AND a.label = 0 AND b.label = 1 GROUP BY 1) o USING (metric)"
    " LEFT JOIN (SELECT metric, count(*) AS authors, avg(d) AS author_difference,"
    "     CASE WHEN sum(d * d) > 0 THEN sum(d) / sqrt(sum(d * d)) END AS z"
    "   FROM (SELECT a.metric, a.author, avg(sign(a.value - b.value)) AS d FROM " + _CLASS_VALUES + " a JOIN " + _CLASS_VALUES + " b"
    "     ON a.metric = b.metric AND a.author = b.author AND a.label = 0 AND b.label = 1 GROUP BY 1, 2) GROUP BY 1) w USING (metric)"
)

# For each month, DuckDB's own regression over all items of earlier months.
RETURN_FORECAST_BACKTEST_SQL = with_labelled(
    ", items AS (SELECT date_trunc('month', p.date)::DATE AS month, round(c.var_sent, 12) AS x, round(p.var_price, 12) AS y"
    " FROM " + _change("sent_avg") + " c JOIN (" + LOG_RETURN_SQL + ") p ON p.date = c.date + 1"
    " WHERE c.var_sent IS NOT NULL AND p.var_price IS NOT NULL)\n"
    "SELECT month, count(*) AS n, count_if((f > 0) = (y > 0)) AS hits, count_if((base > 0) = (y > 0)) AS baseline_hits,"
    " sqrt(avg((f - y) ** 2)) AS rmse, sqrt(avg((base - y) ** 2)) AS baseline_rmse"
    " FROM (SELECT i.month, i.y, l.base, l.slope * i.x + l.intercept AS f FROM items i JOIN"
    "   (SELECT m.month, regr_slope(e.y, e.x) AS slope, regr_intercept(e.y, e.x) AS intercept, avg(e.y) AS base"
    "    FROM (SELECT DISTINCT month FROM items) m JOIN items e ON e.month < m.month GROUP BY 1"
    "    HAVING count(*) >= 30 AND min(e.x) < max(e.x)) l ON l.month = i.month) GROUP BY month"
)

SURGE_PRICE_STUDY_SQL = with_labelled(
    ", trend AS (SELECT *, negative + positive + neutral AS posts FROM (" + _TREND + ")),\n"
    "returns AS (SELECT date, var_price FROM (" + LOG_RETURN_SQL + ") WHERE var_price IS NOT NULL),\n"
    "surges AS (SELECT date, CASE WHEN negative / (negative + positive) >"
    "     (SELECT sum(negative) / (sum(negative) + sum(positive)) FROM trend) THEN 'negative' ELSE 'positive' END AS mood"
    "   FROM (SELECT t.*, (SELECT coalesce(sum(posts), 0) FROM trend b WHERE b.date BETWEEN t.date - 30 AND t.date - 1) / 30 AS usual FROM trend t)"
    "   WHERE date >= (SELECT min(date) FROM trend) + 30 AND usual > 0 AND posts >= 3 * usual AND negative + positive > 0)\n"
    "SELECT mood, k AS day_offset, count(DISTINCT s.date) AS surges, count(var_price) AS n, avg(var_price) AS mean_return,"
    " avg(var_price) - (SELECT avg(var_price) FROM returns) AS excess_return"
    " FROM surges s CROSS JOIN (SELECT unnest(range(-7, 8)) AS k) o LEFT JOIN returns r ON r.date = s.date + CAST(k AS INTEGER) GROUP BY 1, 2"
)

HASHTAG_TRENDS_SQL = with_labelled(
    ", tags AS (SELECT DISTINCT l.id, date_trunc('month', l.date)::DATE AS month, l.sentiment_label AS label,"
    "     unnest(regexp_extract_all(lower(t.text), '#([\\p{L}\\p{N}_]+)', 1)) AS tag"
    "   FROM labelled l JOIN (SELECT id, regexp_replace(text, '(?:https?://|www\\.)[^" + WS_CLASS + "]*', '', 'g') AS text"
    "     FROM (" + DEDUP_POSTS_SQL + ")) t USING (id) WHERE l.date IS NOT NULL),\n"
    "monthly AS (SELECT month, tag, count(*) AS posts, count_if(label = 0) AS negative, count_if(label = 1) AS positive,"
    "   count_if(label = 2) AS neutral FROM tags WHERE regexp_matches(tag, '\\p{L}') GROUP BY 1, 2)\n"
    "SELECT m.*, coalesce(p.posts, 0) AS previous_posts FROM monthly m LEFT JOIN monthly p ON p.tag = m.tag AND p.month = m.month - INTERVAL 1 MONTH"
)

LEXICON_CANDIDATES_SQL = with_labelled(
    ", items AS (SELECT l.id, l.text, a.positive FROM labelled l JOIN (SELECT post_id, min(sentiment) = 1 AS positive FROM annotations"
    "   WHERE sentiment IS NOT NULL GROUP BY 1 HAVING min(sentiment) = max(sentiment) AND min(sentiment) <> 0) a ON a.post_id = l.id),\n"
    "words AS (SELECT word, count_if(positive) AS p, count_if(NOT positive) AS n"
    "   FROM (SELECT DISTINCT id, positive, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS word FROM items)"
    "   WHERE word NOT IN (SELECT word FROM lexicon) GROUP BY 1),\n"
    "cells AS (SELECT word, p, n, p + 0.5 AS a, (SELECT count_if(positive) FROM items) - p + 0.5 AS b,"
    "   n + 0.5 AS c, (SELECT count_if(NOT positive) FROM items) - n + 0.5 AS d FROM words)\n"
    "SELECT word, p AS positive_posts, n AS negative_posts, ln(a / b) - ln(c / d) AS log_odds,"
    " (ln(a / b) - ln(c / d)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z FROM cells"
)

# The log-likelihood ratio written as entropies; every count is a whole number, so 0 ln 0 is 0 * ln 1.
DAY_KEYWORDS_SQL = with_labelled(
    ", items AS (SELECT id, date, text FROM labelled WHERE date IS NOT NULL),\n"
    "days AS (SELECT date, count(*) AS n, (SELECT count(*) FROM items) - count(*) AS m FROM items GROUP BY 1),\n"
    "words AS (SELECT date, word, count(*) AS a"
    "   FROM (SELECT DISTINCT id, date, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS word FROM items) GROUP BY 1, 2),\n"
    "cells AS (SELECT w.date, w.word, a, CAST(t.posts - a AS BIGINT) AS b, n, m FROM words w JOIN days USING (date)"
    "   JOIN (SELECT word, sum(a) AS posts FROM words GROUP BY 1) t USING (word)),\n"
    "scored AS (SELECT *, 2 * (a * ln(a) + b * ln(greatest(b, 1)) + (n - a) * ln(greatest(n - a, 1)) + (m - b) * ln(greatest(m - b, 1))"
    "   + (n + m) * ln(n + m) - n * ln(n) - m * ln(m) - (a + b) * ln(a + b) - (n + m - a - b) * ln(greatest(n + m - a - b, 1))) AS score"
    "   FROM cells WHERE a >= 2 AND a * m > b * n)\n"
    "SELECT date, row_number() OVER (PARTITION BY date ORDER BY round(score, 9) DESC, word) AS rank, word, a AS posts, b AS other_posts, score"
    " FROM scored QUALIFY rank <= 10"
)

TEMPLATE_ACCOUNTS_SQL = (
    "WITH own AS (SELECT author, array_to_string(regexp_extract_all(lower(regexp_replace(regexp_replace(text,"
    " '(?:https?://|www\\.)[^" + WS_CLASS + "]*', '', 'g'), '@[A-Za-z0-9_]+', '', 'g')), '\\p{L}+'), ' ') AS template"
    " FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY " + LATEST_CRAWL_ORDER_SQL + ") = 1)"
    " WHERE author IS NOT NULL AND text IS NOT NULL AND NOT starts_with(text, 'RT')),\n"
    "used AS (SELECT author, template, count(*) AS n, row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, template) AS place"
    " FROM own GROUP BY 1, 2)\n"
    "SELECT author, CAST(sum(n) AS BIGINT) AS posts, count(*) AS templates, max(template) FILTER (WHERE place = 1) AS top_template,"
    " max(n) AS top_template_posts, sum(n) >= 20 AND sum(n) >= 10 * count(*) AS machine FROM used GROUP BY 1"
)
STREAM_HOURLY_VOLUME_EXACT_SQL = (
    "SELECT hour, id, count(*) FILTER (WHERE NOT late) AS on_time_rows, count(*) FILTER (WHERE late) AS late_rows,"
    " CASE WHEN bool_and(late) THEN 'late' ELSE 'posts' END AS counted_as FROM (SELECT id, date_trunc('hour', posted_utc) AS hour,"
    " ingested_at >= date_trunc('hour', posted_utc) + INTERVAL 49 HOUR AS late FROM (SELECT *, " + _UTC + " AS posted_utc FROM posts)"
    " WHERE posted_utc IS NOT NULL) GROUP BY hour, id"
)
# Every copy of a post is labelled; a copy counts if no later one was known at the cut.
TREND_VINTAGES_SQL = (
    "WITH labelled AS (" + LABELLED_POSTS_SQL.replace("QUALIFY row_number() OVER (PARTITION BY id ORDER BY " + LATEST_CRAWL_ORDER_SQL + ") = 1", "")
    + "), copies AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY " + LATEST_CRAWL_ORDER_SQL.replace("posted_at", "date") + ") AS newer FROM labelled),"
    " known AS (SELECT c.*, age_days, timezone('UTC', (c.date + 1 + age_days)::TIMESTAMP) AS cut"
    " FROM copies c, (SELECT unnest([0, 1, 2, 7, 30]) AS age_days) WHERE c.date IS NOT NULL)"
    " SELECT date, age_days, count(*) FILTER (WHERE sentiment_label = 0) AS negative, count(*) FILTER (WHERE sentiment_label = 1) AS positive,"
    " count(*) FILTER (WHERE sentiment_label = 2) AS neutral FROM known k WHERE ingested_at < cut AND NOT EXISTS"
    " (SELECT 1 FROM copies o WHERE o.id = k.id AND o.newer < k.newer AND o.ingested_at < k.cut) GROUP BY date, age_days"
)
OPINION_SHIFT_SOURCES_SQL = with_labelled(
    ", scored AS (SELECT date_trunc('month', date)::DATE AS month, author, CASE sentiment_label WHEN 1 THEN 1.0 WHEN 0 THEN -1.0 ELSE 0.0 END AS score"
    " FROM labelled WHERE date IS NOT NULL AND author IS NOT NULL),"
    " m AS (SELECT month, count(*) AS n, avg(score) AS mean FROM scored GROUP BY month),"
    " a AS (SELECT s.month, author, count(*) / any_value(m.n) AS w, avg(score) AS s FROM scored s JOIN m ON m.month = s.month GROUP BY s.month, author),"
    " p AS (SELECT c.month, b.month AS before, c.mean AS m1, b.mean AS m0 FROM m c JOIN m b ON b.month = c.month - INTERVAL 1 MONTH)"
    " SELECT month, m1 - m0 AS change,"
    " coalesce((SELECT sum((x.w + y.w) / 2 * (y.s - x.s)) FROM a x JOIN a y ON x.author = y.author WHERE x.month = before AND y.month = p.month), 0) AS changed_minds,"
    " coalesce((SELECT sum((y.w - x.w) * ((x.s + y.s) / 2 - m0)) FROM a x JOIN a y ON x.author = y.author WHERE x.month = before AND y.month = p.month), 0) AS changed_activity,"
    " coalesce((SELECT sum(y.w * (y.s - m0)) FROM a y WHERE y.month = p.month AND y.author NOT IN (SELECT author FROM a WHERE month = before)), 0) AS newcomers,"
    " coalesce((SELECT sum(x.w * (m0 - x.s)) FROM a x WHERE x.month = before AND x.author NOT IN (SELECT author FROM a WHERE month = p.month)), 0) AS leavers,"
    " (SELECT count(*) FROM a x JOIN a y ON x.author = y.author WHERE x.month = before AND y.month = p.month) AS staying_authors FROM p"
)
