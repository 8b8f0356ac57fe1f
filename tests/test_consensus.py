"""Merged human labels against the same estimate written out post by post."""

import math
from collections import defaultdict

from postpulse.operators.consensus import consensus_labels

SAID = (-1, 0, 1)


def merged(rows):
    items = defaultdict(list)
    for post, annotator, said in rows:
        if said in SAID:
            items[post].append((annotator, said))
    truth = {i: [sum(s == j for _, s in r) / len(r) for j in SAID] for i, r in items.items()}
    for _ in range(20):
        share = [(1 + sum(t[j] for t in truth.values())) / (3 + len(items)) for j in range(3)]
        given = defaultdict(float)
        for i, ratings in items.items():
            for a, s in ratings:
                for j in range(3):
                    given[a, j, s] += truth[i][j]
        error = {(a, j, s): ((5 if SAID[j] == s else 1) + given[a, j, s]) / (7 + sum(given[a, j, k] for k in SAID)) for a, j, s in list(given)}
        for i, ratings in items.items():
            likely = [share[j] * math.prod(error[a, j, s] for a, s in ratings) for j in range(3)]
            truth[i] = [v / sum(likely) for v in likely]
    return {i: (len(items[i]), next(s for s, v in zip(SAID, t) if v >= max(t) - 1e-9), max(t)) for i, t in truth.items()}


def test_merged_labels(spark, data_root):
    for folder in ("sf0.01", "odd"):
        annotations = spark.read.parquet(f"{data_root}/{folder}/annotations.parquet")
        expected = merged([tuple(r) for r in annotations.select("post_id", "annotator", "sentiment").collect()])
        labels, errors = consensus_labels(annotations)
        found = {r.post_id: r for r in labels.collect()}
        assert found.keys() == expected.keys()
        for post, (ratings, sentiment, confidence) in expected.items():
            assert (found[post].ratings, found[post].sentiment) == (ratings, sentiment)
            assert abs(found[post].confidence - confidence) < 1e-9
        for j in range(3):
            assert all(abs(r[1] - 1) < 1e-9 for r in errors.groupBy("annotator").agg({f"e{j}": "sum"}).collect())


def test_no_ratings(spark):
    empty = spark.createDataFrame([(1, "a", None)], "post_id long, annotator string, sentiment int")
    assert consensus_labels(empty)[0].isEmpty()
