"""Influence in made-up repost networks, against a dense solution of its equation."""

import numpy as np
import pytest

from postpulse.operators.influence import influence, repost_links


def solved(links, damping=0.85):
    """Power iteration over the full matrix until nothing changes."""
    names = sorted({name for pair in links for name in pair})
    place = {name: i for i, name in enumerate(names)}
    weight = np.zeros((len(names), len(names)))
    for (a, b), w in links.items():
        weight[place[b], place[a]] = w
    given = weight.sum(axis=0)
    rank = np.full(len(names), 1 / len(names))
    for _ in range(2000):
        passed = weight @ np.divide(rank, given, out=np.zeros(len(names)), where=given > 0)
        rank = (1 - damping) / len(names) + damping * (passed + rank[given == 0].sum() / len(names))
    return dict(zip(names, rank))


def check(spark, links):
    rows = [(a, b, w) for (a, b), w in links.items()]
    found = {r.account: r for r in influence(spark.createDataFrame(rows, "source string, target string, weight long")).collect()}
    expected = solved(links)
    assert found.keys() == expected.keys()
    assert sum(r.influence for r in found.values()) == pytest.approx(1)
    for name, value in expected.items():
        assert found[name].influence == pytest.approx(value, rel=1e-4)
        assert found[name].reposts == sum(w for (_, b), w in links.items() if b == name)
        assert found[name].reposters == sum(b == name for _, b in links)


def test_chain_with_a_crowd_at_its_far_end(spark):
    check(spark, {(f"fan{i}", "n0"): 1 for i in range(50)} | {(f"n{i}", f"n{i + 1}"): 2 for i in range(12)})


def test_network_with_circles(spark):
    rng = np.random.default_rng(1)
    pairs = {tuple(f"a{x}" for x in rng.choice(30, 2, replace=False)): int(rng.integers(1, 5)) for _ in range(90)}
    check(spark, pairs | {("b0", "b1"): 1, ("b1", "b0"): 1, ("b1", "a3"): 7})


def test_links_are_counted_per_post(spark):
    # Made-up posts: repeated rows, other spellings, self-reposts and texts that are no reposts.
    rows = [
        (1, "Ann", "RT @Bob_1: hello"), (1, "ann", "RT @bob_1: hello"), (2, "ANN", "RT @bob_1"), (3, "ann", "RT @ANN: me"),
        (4, None, "RT @bob_1: x"), (5, "cid", "rt @bob_1"), (6, "cid", " RT @bob_1"), (7, "cid", "RT @: x"), (8, "cid", None),
        (9, "Élan", "RT @ann-b"),
    ]
    links = repost_links(spark.createDataFrame(rows, "id long, author string, text string")).collect()
    assert {tuple(r) for r in links} == {("ann", "bob_1", 2), ("Élan", "ann", 1)}


def test_no_reposts(spark):
    assert influence(spark.createDataFrame([], "source string, target string, weight long")).count() == 0
