import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from made_texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start long, size long, hash string"


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts by id: nulls, empty and very long ones, copies, near copies, shared passages."""
    base, passage = prose(1, 300), prose(2, 60)
    texts = {i: prose(100 + i, 5 + 13 * i % 200) for i in range(30)}
    texts |= {40: base, 41: base, 42: base + "\n", 43: base.replace(" ", "  "), 44: base.replace("an", "AN")}
    texts |= {50 + i: " ".join(w if j != 20 * i + 3 else f"x{i}" for j, w in enumerate(base.split())) for i in range(12)}
    texts |= {70 + i: f"{prose(300 + i, 30)} {passage} {prose(400 + i, 30)}" for i in range(6)}
    texts |= {80: None, 81: None, 82: "", 83: " \t\n", 84: "one", 85: "ONE", 86: "two words", 87: "!!! 123 %%%", 88: "éß \U0001f600 中文"}
    texts |= {90: "ab " * 500, 91: "a" * 5000, 92: prose(5, 30_000), 93: passage}
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as a table with columns whose names operators also use."""
    rows = [(i, text, ("en" if i % 2 else None), None, None, 1, 2, "x") for i, text in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def unidentified_docs(spark):
    """Repeated rows and rows without an id."""
    rows = [(1, "same words here in this text", *[None] * 6)] * 3 + [(None, None, *[None] * 6), (None, "same words here in this text", *[None] * 6)]
    return spark.createDataFrame(rows, SCHEMA)
