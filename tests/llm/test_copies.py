"""Exact copies, near copies and repeated passages, against brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import exact_dedup, set_join, substrings
from postpulse.llm.components import components


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_copies(odd_docs, odd_texts):
    groups = defaultdict(list)
    for i, text in odd_texts.items():
        groups[squeezed(text)].append(i)
    rows = exact_dedup.deduplicate_once(odd_docs).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        group = groups[squeezed(odd_texts[row.doc_id])]
        keep = min(group, key=lambda i: (-len(odd_texts[i] or ""), i))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), row.doc_id == keep)
        assert bytes(row.digest).hex() == hashlib.sha256(squeezed(odd_texts[row.doc_id]).encode()).hexdigest()


def test_later_batches_meet_the_index(spark, tmp_path):
    index = exact_dedup.open_index(spark, "test_digests", f"file://{tmp_path}/index", 4)
    first = spark.createDataFrame([(5, "a b"), (6, "c")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "a   b"), (2, "d"), (3, "d")], "doc_id long, text string")
    exact_dedup.deduplicate(first, index, str(tmp_path), "one").collect()
    for _ in range(2):  # a batch that runs again changes nothing
        rows = exact_dedup.deduplicate(second, index, str(tmp_path), "two").collect()
        assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {(1, 5, 2, False), (2, 2, 2, True), (3, 2, 2, False)}
        assert spark.table(index).count() == 4
    third = spark.createDataFrame([(9, "ab"), (0, " ab"), (7, "d"), (8, "e")], "doc_id long, text string")
    rows = exact_dedup.deduplicate(third, index, str(tmp_path), "three").collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {(9, 5, 4, False), (0, 5, 4, False), (7, 2, 3, False), (8, 8, 1, True)}


def shingles(text, words):
    tokens = (text or "").encode().lower().split()
    if len(tokens) < words:
        return frozenset([tuple(tokens)] if tokens else [])
    return frozenset(tuple(tokens[i : i + words]) for i in range(len(tokens) - words + 1))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 60)])
def test_near_copies(odd_docs, odd_texts, words, percent):
    sets = {i: shingles(text, words) for i, text in odd_texts.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    rows = set_join.similar_groups(odd_docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(rows) == len(sets)


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(2, 60), 200, 1000]:
        whole = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        for _ in range(5):
            other = np.delete(whole, rng.choice(size, rng.integers(0, size // 4 + 1), replace=False))
            other = np.unique(np.append(other, rng.integers(0, 2**64, rng.integers(0, size // 8 + 1), dtype=np.uint64)))
            shared = len(np.intersect1d(whole, other))
            if shared < len(whole) + len(other) - shared and 100 * shared >= percent * (len(whole) + len(other) - shared):
                assert np.intersect1d(set_join.signatures(whole, percent)[0], set_join.signatures(other, percent)[0]).size


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_can_spare_common_signatures(percent):
    """Similar sets share more signatures than either may leave out for being common."""
    rng = np.random.default_rng(percent)
    for _ in range(20_000):
        whole = np.unique(rng.integers(0, 2**64, rng.integers(10, 60), dtype=np.uint64))
        other = whole.copy()
        changed = rng.choice(len(whole), max(1, len(whole) * (100 - percent) // (100 + percent)), replace=False)
        other[changed] = rng.integers(0, 2**64, len(changed), dtype=np.uint64)
        other = np.unique(other)
        shared = len(np.intersect1d(whole, other))
        if 100 * shared >= percent * (len(whole) + len(other) - shared):
            (a, a_room), (b, b_room) = (set_join.signatures(s, percent) for s in (whole, other))
            assert len(np.intersect1d(a, b)) > max(a_room, b_room)


def test_large_groups_meet_in_blocks(spark):
    """One large component, an outsider and small components; the large one is not compared with itself.

    The small components form a second group; a third one repeats it and gives no pair again.
    """
    rng = np.random.default_rng(1)
    parts = [(1, n, 7 if n < 3000 else n) for n in range(3001)] + [(2, n, n // 3 % 40) for n in range(5000, 5300)] + [(4, n, n % 7) for n in range(6000, 6060)]
    rows = [(g, n, c, 50, [int(x) for x in rng.integers(0, 4, 8)], []) for g, n, c in parts]
    again = [(3, *r[1:]) for r in rows if r[0] == 2]
    table = spark.createDataFrame(rows + again, "group long, node long, component long, size long, sieve array<long>, wide array<long>")
    sized = table.join(table.groupBy("group").agg(F.count("node").alias("members")), "group")
    blocks = set_join._blocks(table, 100)
    assert blocks.groupBy("group", "block").count().agg({"count": "max"}).first()[0] < 200
    expected = Counter()
    for group in (1, 2, 4):
        own = [r for r in rows if r[0] == group]
        for a in own if group > 1 else own[-1:]:
            for b in own:
                if a[2] != b[2] and (group == 1 or a[1] < b[1]) and 190 * sum((x ^ y).bit_count() for x, y in zip(a[4], b[4])) <= 1000:
                    expected[min(a[1], b[1]), max(a[1], b[1])] += 1
    found = Counter((min(r), max(r)) for r in map(tuple, set_join._crossing(sized, 90, 100).collect()))
    assert expected and found == expected


def test_crowded_groups_do_not_multiply_tasks(spark):
    """Unevenly full partitions are joined by a task each, even where Spark splits small ones."""
    session = spark.newSession()
    for name, value in (("coalescePartitions.enabled", "false"), ("advisoryPartitionSizeInBytes", "1k"),
                        ("skewJoin.skewedPartitionThresholdInBytes", "1k"), ("skewJoin.skewedPartitionFactor", "1")):
        session.conf.set(f"spark.sql.adaptive.{name}", value)
    bits = np.random.default_rng(4).integers(0, 2**62, (600, 8)).tolist()
    rows = [(g, members, n, n, 50, bits[n], []) for g, members in ((1, 600), (2, 90), (3, 80), (4, 9)) for n in range(members)]
    table = session.createDataFrame(rows, "group long, members long, node long, component long, size long, sieve array<long>, wide array<long>")
    pairs = set_join._crossing(table, 90, 100)
    assert pairs.rdd.getNumPartitions() <= 2 * int(session.conf.get("spark.sql.shuffle.partitions"))


def test_large_sets_are_told_apart_before_they_meet(spark):
    """Of three sets too large for the short parities, only the two alike ones remain a pair. A set leaves its most
    crowded groups first, and never one of two."""
    rng = np.random.default_rng(3)
    one, unlike = (np.unique(rng.integers(0, 2**64, 3000, np.uint64)) for _ in range(2))
    alike = np.unique(np.concatenate([one[:2900], unlike[:40]]))
    bits = [[set_join._parity(s, 512).view(np.int64).tolist(), set_join._wide_parity(s).view(np.int64).tolist()] for s in (one, alike, unlike)]
    rows = [(1, 3, n, n, 3000, *b) for n, b in enumerate(bits)]
    table = spark.createDataFrame(rows, "group long, members long, node long, component long, size long, sieve array<long>, wide array<long>")
    assert [tuple(sorted(r)) for r in set_join._crossing(table, 80).collect()] == [(0, 1)]

    groups = [(g, members, 1, n, 0) for g, members in ((1, 5), (2, 4), (3, 3), (4, 2)) for n in range(members)]
    groups = spark.createDataFrame(groups, "group long, members long, signatures long, node long, pivot long")
    firsts = spark.createDataFrame([(0, 0), (1, 1), (2, 9), (3, 1), (4, 0)], "node long, room long")
    left = {(r.group, r.node) for r in set_join._less_common(groups, firsts).collect()}
    assert left == {(1, 0), (2, 0), (3, 0), (4, 0), (2, 1), (3, 1), (4, 1), (2, 3), (1, 4)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 90, 90: 90}


def test_repeated_passages(odd_docs, odd_texts):
    seen, expected = set(), {}
    for i in sorted(odd_texts):
        text = (odd_texts[i] or "").encode()
        removed = np.zeros(len(text), bool)
        for at in range(len(text) - 99):
            string = text[at : at + 100]
            removed[at : at + 100] |= string in seen
            seen.add(string)
        kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
        expected[i] = (len(text), int(removed.sum()), int((np.diff(removed.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept)
    rows = substrings.remove_repeats(odd_docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in rows} == expected


def test_empty_tables_and_rows_without_id(no_docs, unidentified_docs):
    for work in (exact_dedup.deduplicate_once, lambda d: set_join.similar_groups(d, 3, 90), substrings.remove_repeats):
        assert work(no_docs).count() == 0
        assert work(unidentified_docs).count() == 5
    for drop in (exact_dedup.drop_exact_copies, set_join.drop_near_copies):
        assert drop(no_docs).columns == no_docs.columns
        assert Counter(r.doc_id for r in drop(unidentified_docs).collect())[1] == 3


def test_sifted_pairs(spark):
    """No similar pair is lost, whatever the sizes; unlike pairs are ruled out however long the texts are."""
    rng = np.random.default_rng(4)
    sets, alike, unlike = [], [], []
    for size in [*range(1, 40), 600, 1020, 1030, 4000, 20_000]:
        whole = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        longer = np.unique(np.append(whole, rng.integers(0, 2**64, size // 4, dtype=np.uint64)))
        sets += [whole, longer, np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))]
        if len(whole) / len(longer) >= 0.8:
            alike.append((len(sets) - 3, len(sets) - 2))
        if size > 20:
            unlike.append((len(sets) - 3, len(sets) - 1))
    bits = [[[int(x) for x in set_join._parity(s, size).view(np.int64)] for size in (None, set_join.PARITY_BITS)] for s in sets]
    rows = [(i, len(s), *b) for i, (s, b) in enumerate(zip(sets, bits))]
    firsts = spark.createDataFrame(rows, "node long, n_shingles long, parity array<long>, sieve array<long>")
    pairs = spark.createDataFrame(alike + unlike, "a long, b long")
    assert {tuple(r) for r in set_join._sifted(pairs, firsts, 80).collect()} == set(alike)
