"""Character language models with interpolated Kneser-Ney smoothing, for several languages at once.

A model is trained on words with their counts. Words are padded with a boundary
character, so a text's log-probability is the sum over its words. For each order
the n-grams of all languages lie in one sorted array of hashes, beside a matrix of
log-probabilities with a column per language.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

ORDER = 5
BOUNDARY = 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class CharModel:
    languages: list[str]
    #: Per order from 1 on: sorted n-gram hashes and their log-probabilities by language.
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    #: Per order from 2 on: sorted context hashes and the log of the weight left to the next lower order.
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    #: Log-probability of a character under an even distribution, and by language of one never seen.
    floor: float = 0.0
    unseen: np.ndarray | None = None

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row per word with its natural log-probability in each language."""
        codes, word, _ = _characters(words, np.ones(len(words)))
        scores = np.zeros((len(words), len(self.languages)))
        keep = np.flatnonzero(word >= 0)
        if len(keep):
            values = self._positions(codes, word, keep)
            starts = np.flatnonzero(np.r_[True, word[keep][1:] != word[keep][:-1]])
            scores[word[keep][starts]] = np.add.reduceat(values, starts, axis=0)
        return scores

    def _positions(self, codes: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the characters at positions ``at``, from the longest known n-gram."""
        total = np.zeros((len(at), len(self.languages)))
        left = np.arange(len(at))
        for order in range(len(self.grams), 0, -1):
            hashes = _gram_hashes(codes, order, at[left])
            found, row = _lookup(self.grams[order - 1][0], hashes)
            total[left[found]] += self.grams[order - 1][1][row[found]]
            left = left[~found]
            if not len(left):
                return total
            if order > 1:
                known, row = _lookup(self.contexts[order - 2][0], _gram_hashes(codes, order - 1, at[left] - 1))
                total[left[known]] += self.contexts[order - 2][1][row[known]]
        total[left] += self.unseen
        return total


def _characters(words: list[str], counts: np.ndarray):
    """All words' characters in one array: ORDER - 1 boundaries before each word and one after it.

    Returns codes, the word of each predicted position (-1 for padding) and its count.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    joined = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    spans = lengths + ORDER
    starts = np.cumsum(spans) - spans
    codes = np.full(int(spans.sum()), BOUNDARY, np.uint32)
    source = np.repeat(np.arange(len(words)), lengths)
    within = np.arange(len(joined)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    codes[starts[source] + ORDER - 1 + within] = joined
    word = np.repeat(np.arange(len(words)), spans)
    offset = np.arange(len(codes)) - starts[word]
    return codes, np.where(offset >= ORDER - 1, word, -1), counts[word]


def _gram_hashes(codes: np.ndarray, order: int, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ``order`` characters that end at each position."""
    value = np.full(len(ends), order, np.uint64)
    for back in range(order - 1, -1, -1):
        value = (value ^ codes[ends - back].astype(np.uint64)) * _STEP
        value ^= value >> np.uint64(31)
    return value


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    row = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[row] == keys, row


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(inverse, values, len(distinct))


def train(words_by_language: dict[str, tuple[list[str], np.ndarray]], discount: float = 0.75) -> CharModel:
    """Fit one model per language on its words and their counts.

    The highest order uses counts, lower orders the number of distinct
    characters seen before an n-gram. Each order's discounted mass goes to the
    next lower one; the lowest interpolates with an even distribution.
    """
    languages = sorted(words_by_language)
    alphabet = len({c for words, _ in words_by_language.values() for w in words for c in w}) + 2
    fitted = [_fit(*words_by_language[lang], discount, alphabet) for lang in languages]
    model = CharModel(languages, floor=float(-np.log(alphabet)))
    for order in range(1, ORDER + 1):
        if order > 1:
            hashes = np.unique(np.concatenate([f[order - 1][3] for f in fitted]))
            weights = np.zeros((len(hashes), len(languages)))
            for column, f in enumerate(fitted):
                weights[np.searchsorted(hashes, f[order - 1][3]), column] = np.log(f[order - 1][4])
            model.contexts.append((hashes, weights))
        hashes, first = np.unique(np.concatenate([f[order - 1][0] for f in fitted]), return_index=True)
        shorter = np.concatenate([f[order - 1][1] for f in fitted])[first]
        context = np.concatenate([f[order - 1][2] for f in fitted])[first]
        # Where a language lacks an n-gram, it falls back to the next lower order.
        if order == 1:
            model.unseen = model.floor + np.log([f[0][4][0] for f in fitted])
            values = np.tile(model.unseen, (len(hashes), 1))
        else:
            values = model.grams[order - 2][1][np.searchsorted(model.grams[order - 2][0], shorter)].copy()
            known, row = _lookup(model.contexts[order - 2][0], context)
            values[known] += model.contexts[order - 2][1][row[known]]
        for column, f in enumerate(fitted):
            at = np.searchsorted(hashes, f[order - 1][0])
            values[at, column] = np.logaddexp(values[at, column], np.log(np.maximum(f[order - 1][5], 1e-300)))
        model.grams.append((hashes, values))
    return model


def _fit(words: list[str], counts: np.ndarray, discount: float, alphabet: int) -> list[tuple]:
    """Per order: n-gram hashes, hashes without their first character, context of each, contexts, their
    weight for the lower order, and each n-gram's own discounted probability."""
    codes, word, weight = _characters(words, np.asarray(counts, float))
    at = np.flatnonzero(word >= 0)
    weight = weight[at]
    orders: list[tuple] = []
    for order in range(ORDER, 0, -1):
        keys, first, inverse = np.unique(_gram_hashes(codes, order, at), return_index=True, return_inverse=True)
        seen = np.bincount(inverse, weight, len(keys))
        ends = at[first]
        context = _gram_hashes(codes, order - 1, ends - 1) if order > 1 else np.zeros(len(keys), np.uint64)
        shorter = _gram_hashes(codes, order - 1, ends) if order > 1 else np.zeros(len(keys), np.uint64)
        contexts, member = np.unique(context, return_inverse=True)
        total = np.bincount(member, seen, len(contexts))
        kinds = np.bincount(member, None, len(contexts))
        own = np.maximum(seen - discount, 0) / total[member]
        orders.append((keys, shorter, context, contexts, discount * kinds / total, own))
        at, weight = ends, np.ones(len(ends))  # continuation counts: one for each distinct longer n-gram
    return orders[::-1]
