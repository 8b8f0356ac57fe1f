"""Fingerprints of made-up texts: estimates against whole shingle sets, and merging."""

import pytest
from made_texts import prose
from pyspark.sql import functions as F

from postpulse.llm import fingerprints as fp


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates(spark):
    base, long = prose(1, 3000), prose(2, 20_000)
    pairs = [
        (base, base[: len(base) * 3 // 4] + prose(3, 700)), (base, prose(4, 3000)), (base, f"{long} {base} {long}"),
        (prose(5, 40), prose(5, 40).upper()), (prose(5, 40), f"{prose(5, 30)} {prose(6, 10)}"), ("one", "one two"),
    ]
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", *[fp.fingerprint(F.col(c)).alias(f"f{c}") for c in "ab"])
    for r in rows.select("a", "b", fp.resemblance(F.col("fa"), F.col("fb")).alias("near"), fp.containment(F.col("fa"), F.col("fb")).alias("held")).collect():
        a, b = shingles(r.a), shingles(r.b)
        exact = len(a | b) < fp.LEAST
        assert r.near == pytest.approx(len(a & b) / len(a | b), abs=1e-9 if exact else 0.12)
        assert r.held == pytest.approx(len(a & b) / len(a), abs=1e-9 if exact else 0.12)


def test_every_hash_below_the_bound_is_kept(spark):
    row = spark.createDataFrame([(prose(7, 20_000),)], "text string").select(
        fp.fingerprint(F.col("text")).alias("kept"), F.array_distinct(fp._shingle_hashes(F.col("text"), 5)).alias("all")).first()
    assert row.kept == sorted(h for h in row["all"] if h < 2**fp.BITS // fp.ONE_IN) and len(row.kept) > 2 * fp.LEAST


@pytest.mark.parametrize("sizes", [(10, 20), (50, 60), (200, 30), (300, 500), (9000, 20), (9000, 4000)])
def test_merged_fingerprints_stand_for_both_texts(spark, sizes):
    texts = [prose(i, size) for i, size in enumerate(sizes)]
    frame = spark.createDataFrame([texts], "a string, b string")
    merged, one, other = frame.select(fp.merge(*[fp.fingerprint(F.col(c)) for c in "ab"]), *[fp._shingle_hashes(F.col(c), 5) for c in "ab"]).first()
    both = sorted({*one, *other})
    below = [h for h in both if h < 2**fp.BITS // fp.ONE_IN]
    assert merged == (below if len(below) >= fp.LEAST else both[: fp.LEAST])


def test_odd_texts(odd_docs, odd_texts, no_docs, unidentified_docs):
    found = {r.doc_id: r for r in fp.fingerprints(odd_docs).withColumn("text", fp.as_text(F.col("fingerprint"))).collect()}
    assert {i: r.n_chars for i, r in found.items()} == {i: len(text or "") for i, text in odd_texts.items()}
    assert all(len(r.text) == 8 * len(r.fingerprint) for r in found.values())
    assert [found[i].fingerprint for i in (80, 81, 82, 83)] == [[]] * 4
    assert found[40].text == found[41].text == found[44].text != found[50].text
    assert found[84].text == found[85].text != found[86].text
    assert fp.fingerprints(no_docs).count() == 0 and fp.fingerprints(unidentified_docs).count() == 5


def test_scripts_without_spaces(spark):
    texts = ["我们今天去公园散步然后回家吃饭", "我们今天去公园散步然后回家睡觉"]
    near = spark.createDataFrame([texts], "a string, b string").select(fp.resemblance(*[fp.fingerprint(F.col(c)) for c in "ab"])).first()[0]
    assert near == pytest.approx(9 / 13)
