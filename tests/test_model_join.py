"""The join-based lookups used for large model tables give the same results as the inlined maps."""

import os

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators.language import detect_language, keep_language
from postpulse.operators.sentiment import score_polarity
from postpulse.plans import incremental
from postpulse.plans.labelled import LABELLED_COLUMNS, prepare_labelled_posts
from postpulse.sources import tables as tb
from postpulse.streaming import jobs

# Made-up texts for the test: repeated texts, NULL, empty, punctuation only,
# intensifiers and negators at the start, words listed for two languages.
TEXTS = [
    "not very good!",
    "not very good!",
    "very bad",
    "not bad at all",
    "good good bad !",
    "!",
    "",
    None,
    "very",
    "the der la le de",
    "das ist gut und the best",
    "Très bien, c'est la vie",
]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")


def test_polarity_join_matches_inline(spark, small, data_root):
    sf0001 = os.path.join(data_root, "sf0.001")
    lexicon = tb.lexicon(spark, sf0001)
    inline = score_polarity(small, lexicon)
    joined = score_polarity(small, lexicon, inline_limit=0)
    assert _rows(joined, ["id", "text", "polarity"]) == _rows(inline, ["id", "text", "polarity"])


def test_language_join_matches_inline(spark, small, data_root):
    sf0001 = os.path.join(data_root, "sf0.001")
    profiles = tb.lang_profiles(spark, sf0001)
    inline = detect_language(small, profiles)
    joined = detect_language(small, profiles, inline_limit=0)
    assert _rows(joined, ["id", "lang"]) == _rows(inline, ["id", "lang"])
    kept = keep_language(small, profiles, "en", inline_limit=0)
    assert _rows(kept, ["id", "lang"]) == _rows(keep_language(small, profiles, "en"), ["id", "lang"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_join_paths_match_on_whole_posts(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    posts = tb.posts(spark, d).select("id", "text")
    profiles, lexicon = tb.lang_profiles(spark, d), tb.lexicon(spark, d)
    cols = ["id", "lang"]
    assert _rows(detect_language(posts, profiles, inline_limit=0), cols) == _rows(detect_language(posts, profiles), cols)
    cleaned = posts.withColumn("text", T.clean_text(F.col("text")))
    cols = ["id", "polarity"]
    assert _rows(score_polarity(cleaned, lexicon, inline_limit=0), cols) == _rows(score_polarity(cleaned, lexicon), cols)


def test_large_model_tables_change_no_label(spark, data_root, tmp_path):
    """60,000 made-up words that no text holds are added to the word lists and the lexicon."""
    folder = os.path.join(data_root, "sf0.001")
    posts, profiles, lexicon = tb.posts(spark, folder), tb.lang_profiles(spark, folder), tb.lexicon(spark, folder)
    made_up = spark.range(60_000).select(F.concat(F.lit("qzx"), F.translate(F.col("id").cast("string"), "0123456789", "bcdfghjklm")).alias("word"))
    many_words = profiles.select("lang", "word").union(made_up.select(F.lit("en"), "word"))
    many_terms = lexicon.select("word", "kind", "value").union(made_up.select("word", F.lit("polarity"), F.lit(1.0)))

    want = _rows(prepare_labelled_posts(posts, profiles, lexicon), LABELLED_COLUMNS)
    assert _rows(prepare_labelled_posts(posts, many_words, many_terms), LABELLED_COLUMNS) == want

    merged = str(tmp_path / "merged")
    incremental.merge_labelled(spark, posts, many_words, many_terms, merged)
    assert _rows(incremental.read_labelled(spark, merged), LABELLED_COLUMNS) == want

    source, table = str(tmp_path / "arrived"), str(tmp_path / "labelled")
    posts.write.parquet(source)
    jobs.label_posts(spark, source, many_words, many_terms, table, str(tmp_path / "checkpoint"))
    rows = jobs.labelled_rows(posts, profiles, lexicon)
    assert _rows(spark.read.parquet(table), rows.columns) == _rows(rows, rows.columns)


def test_small_models_are_searched_by_hash_set(spark):
    """Words that are in no model must not cost a search of its map."""
    words = [chr(97 + i) * 3 for i in range(12)]
    texts = spark.createDataFrame([("aaa bbb xyz",)], "text string")
    profiles = spark.createDataFrame([("en", w) for w in words], "lang string, word string")
    lexicon = spark.createDataFrame([(w, "polarity", 0.5) for w in words], "word string, kind string, value double")
    for found in (detect_language(texts, profiles), score_polarity(texts, lexicon)):
        assert "INSET" in found._jdf.queryExecution().optimizedPlan().toString()
