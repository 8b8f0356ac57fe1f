"""Hard negatives of made-up vectors, against a full sort of all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<long>, cell string"


def expected(rows, anchors):
    rows = {i: (label, np.array(vector, float)) for i, label, vector, *_ in rows if None not in (i, label, vector)}
    width = max(len(v) for _, v in rows.values())
    rows = {i: (label, np.pad(v, (0, width - len(v)))) for i, (label, v) in rows.items()}
    found = set()
    for a in filter(anchors, rows):
        scores = sorted((-int(rows[a][1] @ v), i, label) for i, (label, v) in rows.items() if i != a)
        for minus, positive, _ in [s for s in scores if s[2] == rows[a][0]][:5]:
            fit = [(i, -m) for m, i, label in scores if label != rows[a][0] and -50 * minus <= -100 * m <= -95 * minus]
            found |= {(a, positive, rank, i, -minus, score) for rank, (i, score) in enumerate(fit[:3], 1)}
    return found


@pytest.mark.parametrize("near", [0, 40])
def test_hard_negatives(spark, monkeypatch, near):
    """Small lists, blocks and steps, so that most searches end early; with many ties and copies of one vector."""
    for name, value in (("QUERIES_PER_LIST", 8), ("ROWS_PER_BLOCK", 60), ("STEP", 16)):
        monkeypatch.setattr(hn, name, value)
    rng = np.random.default_rng(near)
    centres = near * rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(0, 3)), [int(x) for x in centres[i % 6] + rng.normal(size=8) * 9], "x") for i in range(600)]
    rows += [(i, i % 2, rows[0][2], "x") for i in range(600, 800)] + [(800, 1, [0] * 8, None), (805, 1, [], None), (810, 1, [50, 3], None)]
    rows += [(815, None, [1] * 8, None), (820, 1, None, None), (None, 1, [1] * 8, None), rows[5]]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result)) and set(result) == expected(rows, lambda i: i % 5 == 0)


def test_whole_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([0.5, -0.001],), ([1.0, None],), (None,), ([nan],), ([1.0, -inf],), ([],)]
    found = spark.createDataFrame(rows, "e array<float>").select(hn.whole_vectors(F.col("e"), 256)).collect()
    assert [r[0] for r in found] == [[128, -1], None, None, None, None, []]


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(none, F.col("vec_id") % 5 == 0).count() == 0
    one = spark.createDataFrame([(5, 1, [1, 2], None)], SCHEMA)
    assert hn.hard_negatives(one, F.col("vec_id") % 5 == 0).count() == 0
