"""Reference SQL (DuckDB dialect) for labelled posts, written from the plain definitions.

It states the same rules as the Spark operators in the simplest relational
form: tokens are unnested one row per token, profiles and lexicon are joined
as tables, and de-duplication uses a window. Tests run it over the same tables
and compare results; it is not used by the library itself.
"""

# Text cleaning patterns in RE2 syntax: emoji ranges, then URLs, then special characters.
CLEAN_TEXT_SQL = (
    "regexp_replace(regexp_replace(regexp_replace({col}, "
    "'[\\x{{200D}}\\x{{205A}}\\x{{231A}}\\x{{23CF}}\\x{{23E9}}\\x{{24C2}}-\\x{{10FFFF}}]', '', 'g'), "
    "'(?:https?://|www\\.)[^\\p{{Z}}\\x{{09}}-\\x{{0D}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]*', '', 'g'), "
    "'[^\\p{{L}}\\p{{N}}_\\p{{Z}}\\x{{09}}-\\x{{0D}}\\x{{1C}}-\\x{{1F}}\\x{{85}}.,?!]', '', 'g')"
)

CALENDAR_DATE_SQL = (
    "CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]|$)') "
    "THEN try_cast(substr({col}, 1, 10) AS DATE) END"
)

# Latest crawl first: ingested_at, then non-NULL likes, then counters and text as tie-breaks.
LATEST_CRAWL_ORDER_SQL = (
    "ingested_at DESC, (likes IS NOT NULL) DESC, likes DESC NULLS LAST, replies DESC NULLS LAST, "
    "retweets DESC NULLS LAST, author DESC NULLS LAST, posted_at DESC NULLS LAST, text DESC NULLS LAST"
)

# Language of every posts row: one row per (rid, lang) with its hit count; best by hits, then code.
DETECTED_LANGUAGE_SQL = """
SELECT r.*, coalesce(b.lang, 'unknown') AS lang
FROM (SELECT *, row_number() OVER () AS rid FROM posts) r
LEFT JOIN (
  SELECT rid, lang FROM (
    SELECT t.rid, p.lang, count(*) AS hits,
           row_number() OVER (PARTITION BY t.rid ORDER BY count(*) DESC, p.lang) AS rk
    FROM (SELECT rid, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS tok
          FROM (SELECT *, row_number() OVER () AS rid FROM posts)) t
    JOIN (SELECT DISTINCT lang, word FROM lang_profiles) p ON p.word = t.tok
    GROUP BY t.rid, p.lang
  ) WHERE rk = 1
) b ON b.rid = r.rid
"""

# Polarity of a cleaned text column ``clean`` keyed by ``rid`` in relation ``cleaned``.
POLARITY_SQL = """
SELECT c.rid, coalesce(s.polarity, 0.0) AS polarity
FROM cleaned c LEFT JOIN (
  SELECT rid, CAST(sum(term) AS DOUBLE) / count(*) AS polarity FROM (
    SELECT k.rid,
      CAST(greatest(least(CAST(pw.value AS DECIMAL(18,8))
             * coalesce(CAST(iw.value AS DECIMAL(18,8)), 1)
             * CASE WHEN k.nxt = '!' THEN 1.25 ELSE 1 END, 1), -1)
           * coalesce(CAST(nw.value AS DECIMAL(18,8)), 1) AS DECIMAL(18,8)) AS term
    FROM (
      SELECT rid, toks[i] AS tok,
             CASE WHEN i > 1 THEN toks[i - 1] END AS prev,
             CASE WHEN i > 2 THEN toks[i - 2] END AS prev2,
             CASE WHEN i < len(toks) THEN toks[i + 1] END AS nxt
      FROM (SELECT rid, toks, unnest(generate_series(1, len(toks))) AS i
            FROM (SELECT rid, regexp_extract_all(lower(clean), '\\p{L}+|!') AS toks FROM cleaned)
            WHERE len(toks) > 0)
    ) k
    JOIN lexicon pw ON pw.word = k.tok AND pw.kind = 'polarity'
    LEFT JOIN lexicon iw ON iw.word = k.prev AND iw.kind = 'intensifier'
    LEFT JOIN lexicon nw ON nw.kind = 'negator'
         AND nw.word = CASE WHEN iw.word IS NOT NULL THEN k.prev2 ELSE k.prev END
  ) GROUP BY rid
) s ON s.rid = c.rid
"""

LABELLED_POSTS_SQL = (
    """
WITH tagged AS ("""
    + DETECTED_LANGUAGE_SQL
    + """),
kept AS (
  SELECT * FROM tagged
  WHERE text IS NOT NULL AND NOT starts_with(text, 'RT') AND lang = 'en'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY """ + LATEST_CRAWL_ORDER_SQL + """) = 1
),
cleaned AS (SELECT *, """
    + CLEAN_TEXT_SQL.format(col="text")
    + """ AS clean FROM kept),
scored AS ("""
    + POLARITY_SQL
    + """)
SELECT c.id, c.author, """
    + CALENDAR_DATE_SQL.format(col="c.posted_at")
    + """ AS date, c.lang, c.clean AS text, s.polarity,
  CASE WHEN s.polarity > 0 THEN 1 WHEN s.polarity < 0 THEN 0 ELSE 2 END AS sentiment_label,
  c.likes, c.replies, c.retweets, c.ingested_at
FROM cleaned c JOIN scored s ON s.rid = c.rid
"""
)


def with_labelled(select_sql: str) -> str:
    """Prefix ``select_sql`` with a ``labelled`` relation holding labelled posts."""
    return "WITH labelled AS (" + LABELLED_POSTS_SQL + ")\n" + select_sql
