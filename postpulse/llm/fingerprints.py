"""Fingerprints of documents: samples of their shingle hashes that can be compared and merged.

A fingerprint keeps every hash of a five-word shingle below a fixed share of the
hash range (FracMinHash of Irber et al., 2022), so it grows with the document and a
short text can still be found inside a long one. As few hashes of a short text lie
below that share, the smallest ones are added until a fingerprint has ``LEAST``
hashes or all. Two fingerprints are compared below the bound up to which both are
complete.

Words lie between white space, in lower case; characters of scripts that put no spaces
between words count as words. A text with fewer than five words is one shingle. Null
texts and texts without words have an empty fingerprint, which equals only
another empty one. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import spaced

WORDS = 5
#: Hashes have so many bits.
BITS = 48
#: One in so many hashes is kept of any text.
ONE_IN = 32
#: Hashes that a fingerprint has at least, if the text has as many shingles.
LEAST = 64
WHITE_SPACE = r"[\x20\x09-\x0D]+"
_BOUND = 2**BITS // ONE_IN


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _shingle_hashes(text: Column, words: int) -> Column:
    def hashes(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - (words - 1), F.lit(1)))
        shingles = F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(found, i, words)), 64 - BITS))
        return F.when(F.size(found) > 0, shingles).otherwise(F.array().cast("array<bigint>"))

    return _bound(F.array_remove(F.split(F.lower(F.coalesce(spaced(text), F.lit(""))), WHITE_SPACE), ""), hashes)


def _sample(hashes: Column) -> Column:
    """What a fingerprint keeps of ascending distinct hashes."""
    below = F.filter(hashes, lambda h: h < _BOUND)
    return _bound(below, lambda b: F.when(F.size(b) >= LEAST, b).otherwise(F.slice(hashes, 1, LEAST)))


def fingerprint(text: Column, words: int = WORDS) -> Column:
    """Expression: the ascending hashes (array of bigint) that stand for ``text``."""
    return _bound(F.sort_array(F.array_distinct(_shingle_hashes(text, words))), _sample)


def _complete_below(hashes: Column) -> Column:
    """The bound below which a fingerprint holds all hashes of its text."""
    return F.when(F.size(hashes) < LEAST, F.lit(2**BITS)).otherwise(F.greatest(F.lit(_BOUND), F.element_at(hashes, -1) + 1))


def merge(one: Column, other: Column) -> Column:
    """The fingerprint of the shingles of two texts together, without the texts."""
    both = _bound(
        F.least(_complete_below(one), _complete_below(other)),
        lambda bound: F.filter(F.sort_array(F.array_union(one, other)), lambda h: h < bound),
    )
    return _bound(both, _sample)


def _shared(one: Column, other: Column, share: Callable[[Column, Column, Column], Column]) -> Column:
    """``share`` of the numbers of hashes of each fingerprint and of both, below their common bound."""
    bound = F.least(_complete_below(one), _complete_below(other))
    sizes = _bound(bound, lambda b: F.array(
        F.size(F.filter(one, lambda h: h < b)), F.size(F.filter(other, lambda h: h < b)),
        F.size(F.filter(F.array_intersect(one, other), lambda h: h < b)),
    ))
    return _bound(sizes, lambda n: share(n[0], n[1], n[2]))


def resemblance(one: Column, other: Column) -> Column:
    """Estimate of the Jaccard similarity of two texts' shingles, 0 to 1; 1 if neither text has any."""
    return _shared(one, other, lambda a, b, both: F.when(a + b > 0, both / (a + b - both)).otherwise(F.when(F.size(one) == F.size(other), 1.0).otherwise(0.0)))


def containment(one: Column, other: Column) -> Column:
    """Estimate of the share of the first text's shingles that the second has; NULL where nothing of the first is comparable."""
    return _shared(one, other, lambda a, b, both: F.when(a > 0, both / a))


def as_text(hashes: Column) -> Column:
    """A fingerprint as a short string: eight characters for each hash."""
    digits = F.transform(hashes, lambda h: F.lpad(F.hex(h), BITS // 4, "0"))
    return F.translate(F.base64(F.unhex(F.array_join(digits, ""))), "\r\n", "")


def fingerprints(docs: DataFrame) -> DataFrame:
    """A row per row of ``docs``: doc_id, n_chars (code points; 0 for a null text) and fingerprint."""
    return docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("n_chars"), fingerprint(F.col("text")).alias("fingerprint"))
