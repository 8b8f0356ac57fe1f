"""Identify the language of documents with character language models learned from labelled ones.

The language with the lowest cross-entropy per character wins. Documents whose
cross-entropy is far above what labelled documents of that language show are
marked as rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.char_model import CharModel, train
from postpulse.llm.tables import documents, held_out, map_texts, stored, without_ids
from postpulse.llm.tokens import slabs

UNKNOWN = "und"
#: Labelled documents to learn from, shared evenly among the languages.
SAMPLE_DOCUMENTS = 6000
#: Word scores that a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Words scored at once.
SCORED_WORDS = 20_000
LONG_TEXT = 200
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    chars: CharModel
    #: By language: usual cross-entropy, the slack above it (at least half the way to an even distribution of
    #: characters), and the further slack for one character, which shrinks with the square root of the length.
    usual: np.ndarray
    slack: np.ndarray
    short_slack: np.ndarray
    #: How sharply differences in cross-entropy tell languages apart.
    sharpness: float = 1.0


class _Scores(dict):
    """Rows of known words' scores; unknown words get the next row and wait to be scored."""

    def __init__(self, model: CharModel):
        super().__init__()
        self.model, self.waiting = model, []
        self.rows = np.zeros((0, len(model.languages) + 1), np.float32)

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.waiting.append(word)
        return row

    def totals(self, texts: list[str]) -> np.ndarray:
        """For each text its log-probability by language and, last, its number of characters."""
        return np.concatenate([self._totals(slab) for slab in slabs(texts)])

    def _totals(self, texts: list[str]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.rows = self.rows[:0]
        words = [list(map(self.__getitem__, _WORD.findall(text.lower()))) for text in texts]
        new = [self.rows]
        for i in range(0, len(self.waiting), SCORED_WORDS):
            part = self.waiting[i : i + SCORED_WORDS]
            lengths = np.fromiter(map(len, part), np.float32, len(part)) + 1
            new.append(np.column_stack([self.model.word_scores(part), lengths]).astype(np.float32))
        self.rows, self.waiting = np.concatenate(new), []
        return np.array([self.rows[w].sum(axis=0, dtype=np.float64) if w else np.zeros(self.rows.shape[1]) for w in words])


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            counts.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
    for lang, words in counts.items():
        yield pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})


def learn(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Fit the models on a sample of labelled documents and calibrate them on another part of it.

    Rows without text or lang are left out; None if no labelled text has a word.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_docs"))
    sizes = stored(sizes, "language_sizes")
    each = F.lit(sample_documents) / F.greatest(F.lit(sizes.count()), F.lit(1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) / 1_000_000
    sample = stored(
        labelled.select("doc_id", "lang", "text").join(F.broadcast(sizes) if sizes.count() <= 1000 else sizes, "lang")
        .where(draw < each / F.col("_docs"))
        .select("lang", "text", (F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(5)) == 0).alias("check")),
        "language_sample",
    )
    counts = (
        map_texts(sample.where(~F.col("check")), _count_words, "lang string, word string, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()
    )
    if not len(counts):
        return None
    chars = train({lang: (list(rows["word"]), rows["n"].to_numpy()) for lang, rows in counts.sort_values(["lang", "word"]).groupby("lang")})
    return _calibrate(chars, sample.where("check"))


def _calibrate(chars: CharModel, sample: DataFrame) -> LanguageModel:
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = _Scores(chars)
        for batch in batches:
            totals = scores.totals(list(batch["text"]))
            entropy = -totals[:, :-1] / np.maximum(totals[:, -1:], 1)
            yield pd.DataFrame({"lang": batch["lang"], "chars": totals[:, -1], "entropy": list(entropy)})

    checked = map_texts(sample, measure, "lang string, chars double, entropy array<double>").where("chars > 0").toPandas()
    n = len(chars.languages)
    usual, slack, short_slack = np.full(n, -chars.floor), np.zeros(n), np.full(n, 10.0)
    for i, lang in enumerate(chars.languages):
        own = checked[checked["lang"] == lang]
        if len(own):
            entropy, length = np.stack(own["entropy"])[:, i], own["chars"].to_numpy()
            usual[i] = np.median(entropy)
            above = np.maximum(entropy - usual[i], 0)
            slack[i] = max(1.5 * above[length >= LONG_TEXT].max(initial=0.0), (-chars.floor - usual[i]) / 2)
            short_slack[i] = 1.5 * (above * np.sqrt(length)).max(initial=5.0)
    model = LanguageModel(chars, usual, slack, short_slack)
    if len(checked):
        entropy = np.stack(checked["entropy"])
        own = np.searchsorted(chars.languages, checked["lang"].to_numpy(str)).clip(0, n - 1)
        losses = {s: -np.log(_shares(entropy, s)[np.arange(len(own)), own] + 1e-12).mean() for s in 2.0 ** np.arange(-2, 8)}
        model.sharpness = min(losses, key=losses.get)
    return model


def _shares(entropy: np.ndarray, sharpness: float) -> np.ndarray:
    share = np.exp(-sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
    return share / share.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of each text.

    Returns a row per input row: doc_id, lang_pred, score (the share of belief in
    that language, 0 to 1), rejected. Texts that are null or have no letter get
    `und`, score 0, and are rejected, as is every text if there is no model.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = _Scores(model.chars) if model else None
        for batch in batches:
            texts = [text if isinstance(text, str) else "" for text in batch["text"]]
            lettered = np.array([any(map(str.isalpha, text)) for text in texts], bool)
            result = pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": UNKNOWN, "score": 0.0, "rejected": True})
            if scores is not None and lettered.any():
                totals = scores.totals(texts)
                length = np.maximum(totals[:, -1], 1)
                entropy = -totals[:, :-1] / length[:, None]
                best = entropy.argmin(axis=1)
                limit = model.usual[best] + model.slack[best] + model.short_slack[best] / np.sqrt(length)
                result["lang_pred"] = np.where(lettered, np.array(model.chars.languages, object)[best], UNKNOWN)
                result["score"] = np.where(lettered, _shares(entropy, model.sharpness).max(axis=1), 0.0)
                result["rejected"] = ~lettered | (entropy.min(axis=1) > limit)
            yield result

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is never learned from."""
    docs = documents(spark, tables_dir)
    fold = held_out("doc_id", 3, 1)
    found = identify(docs, learn(docs.where(~fold)))
    return found.select("doc_id", fold.alias("held_out"), "lang_pred", "score", "rejected")


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language the models reject."""
    return without_ids(docs, identify(docs, learn(docs)).where("rejected"))
