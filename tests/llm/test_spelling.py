"""Spelling variants of made-up words, against a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from postpulse.llm import spelling


def near(a, b):
    """Whether one character was inserted, deleted or replaced."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) == 1:
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
    return len(long) == len(short) and sum(x != y for x, y in zip(a, b)) == 1


def expected(counts, dominance):
    found = {}
    for word, n in counts.items():
        others = sorted((w for w in counts if near(word, w)), key=lambda w: (-counts[w], w))
        form = others[0] if others and counts[others[0]] >= dominance * n else None
        found[word] = (n, len(others), form, counts[form] if form else None)
    roots = {}
    for word in found:
        roots[word] = word
        while form := found[roots[word]][2]:
            roots[word] = form
    return {word: (*row, roots[word]) for word, row in found.items()}


def variants(words, **options):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(words, **options).collect()}


@pytest.mark.parametrize("letters, lengths, least", [("ab", (7, 12), 7), ("abcé\U0001f600", (1, 4), 1)])
def test_variants(spark, letters, lengths, least):
    rng = random.Random(2)
    occurrences = Counter("".join(rng.choices(letters, k=rng.randint(*lengths))) for _ in range(500))
    chain = ["abababab", "abababa", "abababac", "abababacd"]
    occurrences |= {w: 2 * 3**i for i, w in enumerate(chain)} | {"a" * 300: 2, "a" * 301: 40, "a" * 20: 7}
    rows = [(w,) for w, n in occurrences.items() for _ in range(n)] + [(None,), (None,), ("",), ("",)]
    counts = {w: n for w, n in occurrences.items() if n >= 2 and len(w) >= least}
    assert variants(spark.createDataFrame(rows, "word string"), least_letters=least, dominance=3) == expected(counts, 3)


def test_searches_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 7)
    words = sorted({"".join(random.Random(i).choices("abc", k=7 + i % 2)) for i in range(300)})
    import numpy as np

    counts = np.ones(len(words), np.int64)
    found = Counter()
    for backwards in (False, True):
        for row in spelling._near_words(np.array(words, object), counts, 7, backwards).itertuples():
            found[row.word] += row.n_near
    # Without splitting the words by their halves, every group is searched as a whole.
    pairs = {(a, b) for a in words for b in words if near(a, b) and min(len(a), len(b)) == 7}
    assert found == Counter(a for a, _ in pairs)


def test_runs_of_letters(odd_docs, odd_texts, no_docs):
    found = Counter((r.doc_id, r.word) for r in spelling.word_runs(odd_docs).collect())
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    runs = ((i, w.translate(lower)) for i, text in odd_texts.items() for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert found == Counter((i, w) for i, w in runs if len(w) >= 7)
    assert spelling.spelling_variants(spelling.word_runs(no_docs)).count() == 0
