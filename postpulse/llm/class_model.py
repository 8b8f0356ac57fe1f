"""Score texts with a class-based bigram language model.

Every counted word has a class. The most frequent words are sorted into classes by
exchange clustering: a word moves to the class in which neighbouring classes
predict each other best. Each other word joins the class that its own neighbours
suit best. The number of classes grows with the vocabulary. A word's probability
is that of its class after the class before, times that of the word within its
class, where unseen words have a share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.buckets import PACKED, bucket_count, by_bucket, packed
from postpulse.llm.tables import documents, held_out, map_texts, stored
from postpulse.llm.tokens import slabs

#: The fewest classes; a larger vocabulary has its size to the power CLASS_GROWTH.
CLASSES = 40
CLASS_GROWTH = 0.3
#: The fewest words that exchange clustering sorts, and how many it sorts for each class.
CLUSTERED_WORDS = 500
WORDS_A_CLASS = 8
SWEEPS = 6
#: Words whose counts every task holds; the counts of others are joined.
HELD_WORDS = 200_000
COUNTED_WORDS = 500_000
#: Weight of a class's overall share in its share after another class.
PRIOR = 20.0
NEIGHBOURS_AT_ONCE = 6_000_000
SUMS_AT_ONCE = 200_000
#: How often a word (by its hash) has a neighbour of a class; neighbours after it are numbered after those before it.
ENTRY = np.dtype([("word", "<u8"), ("near", "<u2"), ("n", "<u4")])


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []


def count_words(docs: DataFrame) -> DataFrame:
    """word (binary) and n over all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text))
                if len(seen) > COUNTED_WORDS:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return map_texts(docs.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_neighbours(docs: DataFrame, frequent: dict[bytes, int]) -> np.ndarray:
    """How often each symbol follows each other one; symbols are the frequent words, other words, and a text's edge."""
    size = len(frequent) + 2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size * size, np.int64)
        symbols = _Symbols(frequent)
        for batch in batches:
            for slab in slabs(text for text in batch["text"] if isinstance(text, str)):
                rows = (np.array([size - 1, *map(symbols.__getitem__, words_of(text)), size - 1]) for text in slab)
                total += np.bincount(np.concatenate([r[:-1] * size + r[1:] for r in rows]), minlength=size * size)
            total[-1] += batch["text"].isna().sum()
        pairs = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pairs, "n": total[pairs]})

    pairs = map_texts(docs.select("text"), count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size * size)
    counts[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    return counts.reshape(size, size)


class _Symbols(dict):
    def __init__(self, known: dict[bytes, int]):
        super().__init__(known)
        self.other = len(known)

    def __missing__(self, word: bytes) -> int:
        return self.other


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(neighbours: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each symbol. The last two symbols keep classes of their own, the last two."""
    symbols = len(neighbours)
    member = np.arange(symbols) % classes
    member[-2:] = classes, classes + 1
    k = classes + 2
    one_hot = np.eye(k)[member]
    table = one_hot.T @ neighbours @ one_hot
    before, after = neighbours.sum(axis=0), neighbours.sum(axis=1)
    for _ in range(sweeps):
        moved = 0
        for word in range(symbols - 2):
            own = member[word]
            one_hot[word] = 0
            right, left = neighbours[word] @ one_hot, neighbours[:, word] @ one_hot
            twice = neighbours[word, word]
            table[own] -= right
            table[:, own] -= left
            table[own, own] -= twice
            gain = (_xlogx(table + right) - _xlogx(table)).sum(axis=1) + (_xlogx(table + left[:, None]) - _xlogx(table)).sum(axis=0)
            same = np.diag(table)
            gain += _xlogx(same + right + left + twice) - _xlogx(same + right) - _xlogx(same + left) + _xlogx(same)
            rows, columns = table.sum(axis=1) + left, table.sum(axis=0) + right
            gain -= _xlogx(rows + after[word]) - _xlogx(rows) + _xlogx(columns + before[word]) - _xlogx(columns)
            best = int(gain[:classes].argmax())
            if gain[best] <= gain[own] + 1e-9:
                best = own
            moved += best != own
            member[word] = best
            one_hot[word, best] = 1
            table[best] += right
            table[:, best] += left
            table[best, best] += twice
        if not moved:
            break
    return member


class _Numbers(dict):
    """Numbers words as they appear; 0 is a text's edge."""

    def __init__(self):
        super().__init__({None: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def classify(docs: DataFrame, core: dict[bytes, int], table: np.ndarray) -> DataFrame:
    """word (its hash), n and class of every word. ``core`` has the classes of the clustered words, and ``table``
    how often each class follows each other one; its last two are other words and a text's edge."""
    size = len(table)
    buckets = bucket_count(docs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, found = _Numbers(), []

        def entries() -> pd.DataFrame:
            words = list(numbers)[1:]
            classes = np.array([size - 1, *(core.get(word, size - 2) for word in words)])
            path = np.concatenate([*found, [0]])
            near = np.concatenate([path[1:] * 2 * size + classes[path[:-1]], path[:-1] * 2 * size + size + classes[path[1:]]])
            near, n = np.unique(near[near >= 2 * size], return_counts=True)
            records = np.empty(len(near), ENTRY)
            records["word"], records["near"], records["n"] = _hashes(words)[near // (2 * size) - 1], near % (2 * size), n
            return packed(records["word"], records, buckets)

        for batch in batches:
            for text in batch["text"]:
                found.append(np.array([0, *map(numbers.__getitem__, words_of(text))]))
            if 2 * sum(map(len, found)) > NEIGHBOURS_AT_ONCE:
                yield entries()
                numbers, found = _Numbers(), []
        if found:
            yield entries()

    share = (table.sum(axis=0) + 1) / (table.sum() + size)
    after = np.log((table + PRIOR * share) / (table.sum(axis=1, keepdims=True) + PRIOR))
    gain = np.concatenate([after - np.log(share), after.T])[:, : size - 2].astype(np.float32)
    clustered = _hashes(core)
    order = np.argsort(clustered)
    clustered, member = clustered[order], np.array(list(core.values()), np.int64)[order]

    def choose(entries: np.ndarray) -> pd.DataFrame:
        entries = entries[np.argsort(entries["word"], kind="stable")]
        starts = np.flatnonzero(np.append(True, entries["word"][1:] != entries["word"][:-1])[: len(entries)])
        word, best = entries["word"][starts], np.zeros(len(starts), np.int64)
        n = np.add.reduceat(np.where(entries["near"] < size, entries["n"], 0).astype(np.int64), starts)
        cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(entries), SUMS_AT_ONCE)), len(starts)))
        for low, high in zip(cuts[:-1], cuts[1:]):
            part = entries[starts[low] : starts[high] if high < len(starts) else None]
            sums = np.add.reduceat(gain[part["near"]] * part["n"][:, None].astype(np.float32), starts[low:high] - starts[low])
            best[low:high] = sums.argmax(axis=1)
        known = np.isin(word, clustered)
        best[known] = member[np.searchsorted(clustered, word[known])]
        return pd.DataFrame({"word": word.view(np.int64), "n": n, "class": best})

    entries = map_texts(docs.select("text"), count, PACKED)
    return stored(by_bucket(entries, ENTRY, choose, "word long, n long, class long"), "word_classes")


@dataclass
class Vocabulary:
    """The counted words; those of them that every task holds come with their counts and classes."""

    words: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    texts: int
    tokens: int
    kinds: int
    totals: np.ndarray  # of each class (log10): what counts in it are divided by


@dataclass
class ClassModel(Vocabulary):
    """A vocabulary and how likely each class follows each other one (log10). After the classes of words come
    unseen words and a text's edge."""

    transition: np.ndarray


def learn_words(docs: DataFrame, held_words: int = HELD_WORDS) -> tuple[Vocabulary, DataFrame]:
    """Count and classify all words of ``docs``. Returns the vocabulary and the stored table of all words."""
    counts = stored(count_words(docs), "word_counts")
    kinds = counts.count()
    texts = docs.count()
    least = _least_count(counts, held_words)
    held = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words = {bytes(word): i for i, word in enumerate(held["word"])}
    classes = max(CLASSES, round(kinds**CLASS_GROWTH))
    clustered = dict(list(words.items())[: max(CLUSTERED_WORDS, WORDS_A_CLASS * classes)])
    neighbours = count_neighbours(docs, clustered)
    member = exchange(neighbours, classes)
    one_hot = np.eye(classes + 2)[member]
    table = classify(docs, dict(zip(clustered, member.tolist())), one_hot.T @ neighbours @ one_hot)
    known = table.where(F.col("n") >= least).select("word", "class").toPandas().set_index("word")["class"]
    sums = table.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).toPandas()
    totals = np.ones(classes)
    totals[sums["class"].to_numpy(np.int64)] += (sums["n"] + sums["kinds"]).to_numpy(np.float64)
    vocabulary = Vocabulary(
        words, held["n"].to_numpy(np.float64), known.loc[_hashes(words).view(np.int64)].to_numpy(np.int64), texts,
        int(sums["n"].sum()) + texts, kinds + (texts > 0), np.log10(totals),
    )
    return vocabulary, table


def _least_count(counts: DataFrame, words: int) -> int:
    """A count that at most so many words reach."""
    sizes = counts.groupBy(F.ceil(F.log2("n") * 16).alias("size")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least"))
    least = 2**62
    for row in sorted(sizes.collect(), key=lambda r: -r["size"]):
        words -= row["words"]
        if words < 0:
            break
        least = row["least"]
    return least


def find_classes(docs: DataFrame, vocabulary: Vocabulary, table: DataFrame) -> DataFrame:
    """The columns of ``docs`` but its text; n_words, n_known (words that were counted), known (the sum of log10 of
    their counts and one), and the classes of the words: path, with -1 for words that no task holds, and for these
    found, their places among them and their classes."""
    kept = dict(docs.drop("text").dtypes)
    known = np.append(np.log10(vocabulary.counts + 1), 0.0)
    classes = np.append(vocabulary.classes, -1).astype(np.int16)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols, row = _Symbols(vocabulary.words), TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = words_of(text)
                at = np.array(list(map(symbols.__getitem__, words)), np.int64)
                rare = _hashes(words[i] for i in np.flatnonzero(at == symbols.other)).view(np.int64)
                out.append((row, len(words), len(words) - len(rare), known[at].sum(), classes[at].tobytes(), rare))
                row += 1
            out = pd.DataFrame(out, columns=["row", "n_words", "n_held", "held", "path", "rare"], index=batch.index)
            yield pd.concat([batch[list(kept)], out], axis=1)

    schema = ", ".join(f"{name} {kind}" for name, kind in kept.items())
    schema += ", row long, n_words long, n_held long, held double, path binary, rare array<long>"
    rows = stored(map_texts(docs, look_up, schema), "text_words")
    rare = (
        rows.select("row", F.posexplode("rare").alias("place", "word")).join(table, "word").groupBy("row")
        .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("sum"), F.collect_list(F.struct("place", "class")).alias("found"))
    )
    return stored(rows.drop("rare").join(rare, "row", "left").select(
        *kept, "n_words", (F.col("n_held") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("held") + F.coalesce("sum", F.lit(0.0))).alias("known"), "path",
        F.col("found.place").alias("places"), F.col("found.class").alias("found"),
    ), "text_classes")


def _paths(batch: pd.DataFrame, unseen: int) -> Iterator[np.ndarray]:
    """The classes of each text's words, between its edges."""
    for path, places, found in zip(batch["path"], batch["places"], batch["found"]):
        path = np.frombuffer(path, np.int16).astype(np.int64)
        rare = np.flatnonzero(path < 0)
        path[rare] = unseen
        if places is not None:
            path[rare[places]] = found
        yield np.concatenate([[unseen + 1], path, [unseen + 1]])


def fit(vocabulary: Vocabulary, rows: DataFrame) -> ClassModel:
    """Learn from texts whose classes were found how classes follow each other."""
    unseen = len(vocabulary.totals)
    size = unseen + 2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(np.concatenate([p[:-1] * size + p[1:] for p in _paths(batch, unseen)]), minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pairs, "n": total[pairs]})

    pairs = map_texts(rows.select("path", "places", "found"), count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size * size)
    table[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    table = table.reshape(size, size)
    share = table.sum(axis=0) + 1
    share[unseen] = 0
    share /= share.sum()
    after = (table + PRIOR * share) / (table.sum(axis=1, keepdims=True) + PRIOR)
    after[:, unseen] = after[:, :unseen] @ 10**-vocabulary.totals
    return ClassModel(**vars(vocabulary), transition=np.log10(after))


def measure(rows: DataFrame, model: ClassModel) -> DataFrame:
    """The scores of texts whose classes were found, with their other columns."""
    kept = dict(rows.drop("n_words", "n_known", "known", "path", "places", "found").dtypes)
    base_total = np.log10(model.tokens + model.kinds + 1)
    totals = np.append(model.totals, [0.0, 0.0])

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[list(kept)].copy()
            out["n_tokens"] = batch["n_words"] + 1
            out["n_known"] = batch["n_known"] + (model.texts > 0)
            out["base_score"] = batch["known"] + np.log10(model.texts + 1) - out["n_tokens"] * base_total
            out["score"] = batch["known"] + [model.transition[p[:-1], p[1:]].sum() - totals[p].sum() for p in _paths(batch, len(model.totals))]
            yield out

    schema = ", ".join(f"{name} {kind}" for name, kind in kept.items())
    return map_texts(rows, work, f"{schema}, n_tokens long, n_known long, base_score double, score double")


def learn(docs: DataFrame, held_words: int = HELD_WORDS) -> tuple[ClassModel, DataFrame]:
    """Fit the model to ``docs``. Returns it and the stored table of all words."""
    vocabulary, table = learn_words(docs, held_words)
    return fit(vocabulary, find_classes(docs.select("doc_id", "text"), vocabulary, table)), table


def score(docs: DataFrame, model: ClassModel, table: DataFrame) -> DataFrame:
    """Score each text under the class model and under smoothed single-word counts.

    Returns a row per input row: doc_id, n_tokens (words and one end), n_known
    (tokens that the model has counted), base_score and score (log10
    probabilities). Null and empty texts consist of the end alone.
    """
    return measure(find_classes(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model, table), model)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score; the model never learns from a seventh of the documents."""
    docs = documents(spark, tables_dir)
    fold = held_out("doc_id", 7, 2)
    vocabulary, table = learn_words(docs.where(~fold))
    rows = find_classes(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fold.alias("held_out"), "text"), vocabulary, table)
    model = fit(vocabulary, rows.where("NOT held_out"))
    return measure(rows, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
