"""Language identification, language-model scores and benchmark items."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from made_texts import prose
from postpulse.llm import char_model, class_model, decontamination, language_id

TONGUES = {"aa": "an der lo mi ta res un vel", "bb": "quo ip zet gru fex wob yk"}


def test_character_probabilities_sum_to_one():
    words = {lang: (prose(1, 300, s).split(), np.ones(300)) for lang, s in TONGUES.items()}
    model = char_model.train(words)
    letters = sorted({c for ws, _ in words.values() for w in ws for c in w}) + ["一"]
    for start in ("", "a", "de", "zzzzz"):
        base = model.word_scores([start + c for c in letters])
        ends = model.word_scores([start])
        # P(next letter) = P(start, letter, end) / P(end | start, letter) / P(start); the end's share is added.
        rest = np.array([_prefix(model, start + c) for c in letters]) - _prefix(model, start)
        assert base.shape == (len(letters), 2)
        assert np.allclose(np.exp(rest).sum(axis=0) + np.exp(ends[0] - _prefix(model, start)), 1, atol=1e-6)


def _prefix(model, word):
    """Log-probability of a word's characters without its end."""
    codes, of, _ = char_model._characters([word], np.ones(1))
    at = np.flatnonzero(of >= 0)[:-1]
    return model._positions(codes, of, at).sum(axis=0) if len(at) else np.zeros(len(model.languages))


def test_languages_are_told_apart(spark, no_docs):
    rows = [(i, prose(i, 3 + i % 50, TONGUES[lang]), lang) for i in range(400) for lang in [("aa", "bb")[i % 2]]]
    # Texts made up for the test: without letters, and in no known language.
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "123 !!", "bb"), (1003, "жщъыэ " * 80, "aa")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language_id.learn(docs.where("doc_id % 4 != 0 AND doc_id < 1000"))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    tested = [i for i, _, _ in rows if i % 4 == 0]
    assert np.mean([found[i].lang_pred == rows[i][2] for i in tested]) > 0.95
    assert not any(found[i].rejected for i, _, _ in rows)
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert all(found[i].rejected for i, _, _ in odd)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.learn(no_docs) is None
    assert language_id.identify(docs.limit(3), None).where("rejected AND lang_pred = 'und'").count() == 3
    assert language_id.drop_unknown_languages(no_docs).count() == 0


def test_scores(odd_docs, odd_texts, no_docs, unidentified_docs):
    known = {i: t for i, t in odd_texts.items() if i % 5}
    tokens = lambda text: [*(text or "").encode().lower().split(), b""]
    counts = Counter(t for text in known.values() for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    model, table = class_model.learn(odd_docs.where("doc_id % 5 != 0"), held_words=600)
    rows = class_model.score(odd_docs, model, table).collect()
    assert (model.tokens, model.kinds, len(rows)) == (total, kinds, len(odd_texts))
    for row in rows:
        text = tokens(odd_texts[row.doc_id])
        base = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in text)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known) == (len(text), sum(counts[t] > 0 for t in text))
        assert row.score < 0
    assert class_model.score(no_docs, *class_model.learn(no_docs)).count() == 0
    assert class_model.score(unidentified_docs, *class_model.learn(no_docs)).where("n_known = 0").count() == 5


def test_rare_words_have_classes(spark):
    """Words of two kinds take turns; far more of them than exchange clustering sorts."""
    rng = np.random.default_rng(3)
    kinds = [[f"{kind}{i}" for i in range(1500)] for kind in "ab"]
    often = 1 / np.arange(1, 1501)
    draws = [rng.choice(1500, (600, 50), p=often / often.sum()) for _ in kinds]
    texts = [" ".join(f"{kinds[0][i]} {kinds[1][j]}" for i, j in zip(*pair)) for pair in zip(*draws)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, table = class_model.learn(docs, held_words=1000)
    a, b = ([w for w in words[400:] if any(f" {w} " in t for t in texts)][-200:] for words in kinds)
    turns, apart = " ".join(f"{x} {y}" for x, y in zip(a, b)), " ".join(a + b)
    found = {r.doc_id: r for r in class_model.score(spark.createDataFrame([(1, turns), (2, apart)], docs.schema), model, table).collect()}
    assert found[1].base_score == pytest.approx(found[2].base_score)
    assert found[1].score > found[2].score + 100


def test_word_probabilities_sum_to_one(odd_docs):
    model, table = class_model.learn(odd_docs, held_words=600)
    sizes = np.zeros(len(model.totals))
    for row in table.collect():
        sizes[row["class"]] += row.n + 1
    assert table.count() == model.kinds - 1
    after = 10**model.transition
    assert np.allclose(after[:, :-2] @ (sizes / 10**model.totals) + after[:, -2] + after[:, -1], 1)


def test_exchange_finds_alternating_classes():
    neighbours = np.zeros((12, 12))
    for a in range(10):
        for b in range(10):
            neighbours[a, b] = 50 if a % 2 != b % 2 else 0
    neighbours[10:, :] = neighbours[:, 10:] = 1
    rng = np.random.default_rng(0).permutation(10)
    mixed = neighbours[np.ix_([*rng, 10, 11], [*rng, 10, 11])]
    member = class_model.exchange(mixed, classes=2)
    assert len({(rng[i] % 2, member[i]) for i in range(10)}) == 2


def test_leaks(spark, odd_docs, no_docs, unidentified_docs):
    passage = prose(2, 60)
    changed = " ".join(w if i != 30 else "zzz" for i, w in enumerate(passage.split()))
    items = [(1, passage.upper().replace(" ", ", ")), (2, changed), (3, None), (4, "not there"), (5, prose(77, 20)), (None, passage)]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(odd_docs, items)
    holders = {*range(70, 76), 93}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(d, i) for d in holders for i in (1, 2, None)}
    assert found.where("item_id = 2").first().shared_shingles == 51
    assert decontamination.drop_leaks(odd_docs, items).count() == odd_docs.count() - len(holders)
    assert decontamination.find_leaks(no_docs, items).count() == 0
    assert decontamination.find_leaks(unidentified_docs, items.limit(0)).count() == 0


def test_every_item_is_found(spark):
    """Items of all lengths and scripts, against a search for their words in a row."""
    # Made-up items and texts; the items are put into the texts whole.
    items = ["vel", "un vel kor", "Lo mi, ta res!", prose(50, 5), prose(51, 40), "今天", "我们今天去公园散步", "กขคงจฉ", "", None, "..."]
    rng = random.Random(3)
    texts = [f"{prose(i, rng.randint(0, 60))} {items[i % 8]} {prose(100 + i, 5)}" for i in range(60)]
    texts += [prose(200 + i, 80) for i in range(20)] + ["他们今天去公园散步了", None, ""]

    def words(text):
        return re.findall(r"[\u0e00-\u0e7f\u4e00-\u9fff]|[a-z]+", (text or "").lower())

    def held(item, text):
        size = min(5, len(item))
        parts = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        return parts and len(parts & {tuple(text[i : i + size]) for i in range(len(text) - size + 1)}) >= 0.8 * len(parts)

    docs, benchmark = (spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string") for rows, key in ((texts, "doc_id"), (items, "item_id")))
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()]
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if held(words(item), words(text))}
    assert len(found) == len(set(found)) and set(found) == expected
    assert {i for _, i in expected} == set(range(8))
