"""Group spelling variants: words of a corpus that one inserted, deleted or replaced character sets apart.

Two such words agree in their first or in their second half, so words meet in
groups that share a half. In each group the words are sorted (those that share
their second half by their reversed spelling), and a word is compared with whole
ranges of the sorted list at once: all words of a range begin alike, so one row of the
edit matrix serves them all, and only the cells next to its diagonal matter. A range is
left out as soon as its common beginning is more than one edit away.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import stored

#: Characters that words consist of; A-Z are put in lower case first.
LETTERS = r"A-Za-z\x{C0}-\x{FF}"
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word is a variant of a near word that occurs at least so many times as often.
DOMINANCE = 10
#: Entries of the sorted lists that one bucket holds on average, and how many words are looked up at once.
BUCKET_ENTRIES, WORDS_AT_ONCE = 100_000, 20_000
FOUND = "word string, n_near long, near_n long, near string"


def word_runs(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """doc_id and word of each maximal run of letters that is long enough; a null text has none."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{least_letters},}}"), 0)).alias("word"))


def vocabulary(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)`` of the words (one row per occurrence) that are long and frequent enough."""
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= least_count)


def _entries(words: DataFrame, buckets: int) -> DataFrame:
    """Each word four times: by either half, among words of its own length and one longer, and of its own and one shorter."""
    def entry(length: Column, backwards: bool) -> Column:
        half = F.floor(length / 2).cast("int")
        shared = F.right("word", length - half) if backwards else F.left("word", half)
        bucket = F.pmod(F.xxhash64(length, F.lit(backwards), shared), F.lit(buckets)).cast("int")
        return F.struct(bucket.alias("bucket"), length.alias("length"), F.lit(backwards).alias("reversed"))

    lengths = [F.char_length("word"), F.char_length("word") - 1]
    return words.select("word", "n", F.inline(F.array(*[entry(length, b) for length in lengths for b in (False, True)])))


def near_pairs(words: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of words one edit apart, each pair once, among sorted distinct words of two adjacent lengths.

    Only words that are equal in their first ``half`` characters are compared.
    """
    width = words.dtype.itemsize // 4
    text = np.zeros((len(words), width + 2), np.uint32)
    text[:, :width] = words.view(np.uint32).reshape(len(words), width)
    size = (text > 0).sum(axis=1)
    common = np.full(len(words), -1)
    common[1:] = (text[1:] != text[:-1]).argmax(axis=1)
    found = [np.zeros((2, 0), np.int64)]
    for first in range(0, len(words), WORDS_AT_ONCE):
        word = np.arange(first, min(first + WORDS_AT_ONCE, len(words)))
        starts = np.flatnonzero(common < half)
        part = np.searchsorted(starts, word, side="right") - 1
        # Edits between the characters that a range begins with and as many of the word's, one fewer, and one more.
        same = np.zeros(len(word), np.int8)
        fewer, more = same + (1 if half else 2), same + 1
        for depth in range(half, width + 1):
            longer = np.flatnonzero(common < depth + 1)
            bounds = np.append(np.searchsorted(longer, starts), len(longer))
            parts = np.diff(bounds)[part]
            row = np.repeat(np.arange(len(part)), parts)
            part = bounds[part[row]] + np.arange(len(row)) - (np.cumsum(parts) - parts)[row]
            ahead = np.append(longer[1:], len(words))[part] - 1 > word[row]
            row, part = row[ahead], part[ahead]
            word, fewer, same, more = word[row], fewer[row], same[row], more[row]
            starts, letter = longer, text[longer[part], depth]
            ended = letter == 0
            beyond = size[word] - depth
            edits = np.where(beyond == 0, same, np.where(beyond == 1, more, fewer))
            near = ended & (np.abs(beyond) <= 1) & (edits == 1)
            found.append(np.stack([word[near], starts[part[near]]]))
            fewer = np.minimum(fewer + (letter != text[word, depth - 1]), same + 1)
            same = np.minimum(np.minimum(same + (letter != text[word, depth]), more + 1), fewer + 1)
            more = np.minimum(more + (letter != text[word, min(depth + 1, width + 1)]), same + 1)
            kept = ~ended & (np.minimum(np.minimum(fewer, same), more) <= 1)
            word, part, fewer, same, more = word[kept], part[kept], fewer[kept], same[kept], more[kept]
            if not len(word):
                break
    one, other = np.concatenate(found, axis=1)
    return one, other


def _near_words(words: np.ndarray, n: np.ndarray, length: int, backwards: bool) -> pd.DataFrame:
    """For each word with near words in its group: their number, and the most frequent of them."""
    spelled = np.array([w[::-1] for w in words] if backwards else words, f"<U{length + 1}")
    order = np.argsort(spelled)
    half = length - length // 2 if backwards else length // 2
    one, other = (order[places] for places in near_pairs(spelled[order], half))
    written = np.array(words, f"<U{length + 1}")
    size = np.char.str_len(written)
    new = size[one] + size[other] <= 2 * length + 1
    if backwards:  # pairs that agree in both halves were found by the first one
        start = written.astype(f"<U{max(1, length // 2)}")
        new &= (start[one] != start[other]) & (length > 1)
    one, other = one[new], other[new]
    word, near = np.concatenate([one, other]), np.concatenate([other, one])
    place = np.empty(len(words), np.int64)
    place[np.argsort(written)] = np.arange(len(words))
    order = np.lexsort((place[near], -n[near], word))
    word, first, count = np.unique(word[order], return_index=True, return_counts=True)
    near = near[order][first]
    return pd.DataFrame({"word": words[word], "n_near": count, "near_n": n[near], "near": words[near]})


def near_words(words: DataFrame) -> DataFrame:
    """For each word of a stored table ``(word, n)`` that has near words: n_near, near_n and near.

    ``near`` is the most frequent near word, of equally frequent ones the first in the order of code points.
    """
    def search(bucket: pd.DataFrame) -> pd.DataFrame:
        groups = bucket.groupby(["length", "reversed"])
        found = [_near_words(g["word"].to_numpy(), g["n"].to_numpy(), *key) for key, g in groups if len(g) > 1]
        return pd.concat(found) if found else pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []})

    buckets = max(1, 4 * words.count() // BUCKET_ENTRIES)
    found = _entries(words, buckets).groupBy("bucket").applyInPandas(search, FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.order")).alias("near_n"), "best.near"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last form that each word of ``(word, form)`` leads to. Every step halves the way that is left."""
    state = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(state.join(further, "root", "left").select("word", "root", "next"), "further_roots")
        if step.where("next IS NOT NULL").isEmpty():
            return state
        state = step.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """The words of a corpus, each with the more common spelling it is a variant of.

    ``words`` has a row per occurrence; further columns are ignored, null words
    left out. Returns per distinct word: word, n (occurrences), n_near (words one edit
    apart), form (the most frequent of them, if it occurs ``dominance`` times as often, else
    null), form_n, and root, which following forms leads to (the word itself without a form).
    """
    known = stored(vocabulary(words, least_letters, least_count), "vocabulary")
    common = F.col("near_n") >= dominance * F.col("n")
    found = stored(known.join(near_words(known), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n"),
    ), "near_words")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
