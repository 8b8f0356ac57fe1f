"""Pack documents into training sequences of a fixed number of tokens, as few as possible.

Documents longer than a sequence are cut into full ones and a rest. How to fill
sequences is decided on the histogram of lengths, which has at most as many
entries as a sequence has tokens, however many documents there are: a
configuration linear program (how often to use each way of filling a sequence) is
solved approximately by multiplicative weights, then rounded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import documents, map_texts, numbered, stored
from postpulse.llm.tokens import encode_texts, tokenizer_file

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Fillings that the linear program's solution mixes.
PRICING_ROUNDS = 200


def best_filling(prices: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of lengths that fits, by dynamic programming; a count for each length.

    ``prices[i]`` and ``counts[i]`` belong to length i. No length is used more often than it occurs.
    """
    lengths = np.flatnonzero(counts[: capacity + 1])
    value = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    price = prices[lengths]
    for room in range(1, capacity + 1):
        usable = np.searchsorted(lengths, room, side="right")
        value[room] = value[room - 1]
        if usable:
            offers = price[:usable] + value[room - lengths[:usable]]
            best = offers.argmax()
            if offers[best] > value[room]:
                value[room], choice[room] = offers[best], lengths[best]
    filling, room = np.zeros(len(counts), np.int64), capacity
    while room > 0:
        length = choice[room]
        if length and filling[length] < counts[length]:
            filling[length] += 1
            room -= length
        else:
            room -= 1
    return filling


def fullest_filling(counts: np.ndarray, capacity: int) -> np.ndarray:
    """The longest length that is left, and with it lengths that leave the least room, longer ones first."""
    filling = np.zeros(len(counts), np.int64)
    lengths = np.flatnonzero(counts)
    filling[lengths[-1]] = 1
    room = capacity - int(lengths[-1])
    left = counts.copy()
    left[lengths[-1]] -= 1
    # reached[k]: the totals, as bits, that the k longest parcels can make up
    parcels, reached, mask = [], [1], (1 << (room + 1)) - 1
    for length in lengths[lengths <= room][::-1]:
        copies, part = min(int(left[length]), room // int(length)), 1
        while copies > 0 and not reached[-1] >> room & 1:
            part = min(part, copies)
            parcels.append((int(length), part))
            reached.append((reached[-1] | reached[-1] << (int(length) * part)) & mask)
            copies, part = copies - part, part * 2
    total = reached[-1].bit_length() - 1
    for k in range(len(parcels), 0, -1):
        if not reached[k - 1] >> total & 1:
            length, part = parcels[k - 1]
            filling[length] += part
            total -= length * part
    return filling


def plan_fillings(counts: np.ndarray, capacity: int, rounds: int = PRICING_ROUNDS) -> list[tuple[np.ndarray, int]]:
    """Fillings and how many sequences use each; together they take every length as often as it occurs.

    Each round prices lengths by weights that fall as they are covered, and adds
    the most valuable filling to the fractional solution. That solution is
    rounded down; what is left over is filled as tightly as possible, each
    filling used as often as the counts allow.
    """
    counts = counts.copy()
    plan: list[tuple[np.ndarray, int]] = []

    def use(filling: np.ndarray, most: int) -> None:
        used = np.flatnonzero(filling)
        times = min(most, int((counts[used] // filling[used]).min()))
        if times > 0:
            plan.append((filling, times))
            counts[used] -= times * filling[used]

    if counts[capacity]:
        whole = np.zeros(len(counts), np.int64)
        whole[capacity] = 1
        use(whole, int(counts[capacity]))
    target = counts.astype(float)
    present = np.flatnonzero(counts)
    if len(present) > 1:
        lengths = np.arange(len(counts))
        least = (counts * lengths).sum() / capacity
        covered, mixture = np.zeros(len(counts)), {}
        for _ in range(rounds):
            weights = np.zeros(len(counts))
            weights[present] = lengths[present] * np.exp(-2.0 * rounds / np.sqrt(rounds) * covered[present] / target[present])
            filling = best_filling(weights, counts, capacity)
            used = np.flatnonzero(filling)
            if not len(used):
                break
            amount = min(least / rounds, float((target[used] / filling[used]).min()))
            covered += amount * filling
            key = filling.tobytes()
            mixture[key] = mixture.get(key, 0.0) + amount
        for key, amount in sorted(mixture.items(), key=lambda x: -x[1]):
            filling = np.frombuffer(key, np.int64)
            if (filling * lengths).sum() == capacity:
                use(filling, int(amount))
    while counts.any():
        use(fullest_filling(counts, capacity), int(counts.sum()))
    return plan


@dataclass
class Places:
    """Where the pieces of each length go: runs of pieces that fill the same place of a filling."""

    key: np.ndarray  # length * 2**40 + number of the run's first piece, sorted
    per_sequence: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[np.ndarray, int]]) -> Places:
        rows, taken, sequence = [], {}, 0
        for filling, times in plan:
            offset = 0
            for length in np.flatnonzero(filling)[::-1].tolist():
                copies = int(filling[length])
                rows.append(((length << 40) + taken.get(length, 0), copies, sequence, offset))
                taken[length] = taken.get(length, 0) + copies * times
                offset += copies * length
            sequence += times
        columns = np.array(sorted(rows), np.int64).reshape(-1, 4).T
        return cls(*columns)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``number``-th piece of a length."""
        run = np.searchsorted(self.key, (length << 40) + number, side="right") - 1
        step = number - (self.key[run] & ((1 << 40) - 1))
        return self.sequence[run] + step // self.per_sequence[run], self.offset[run] + step % self.per_sequence[run] * length


def cut(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, ids_crc32."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode_texts(batch["text"], tokenizer, end_id)):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes())))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), pieces, schema)


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is the ids of its whole text (null: empty) and ``end_id``.
    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. Repeated rows are packed as often as they occur; an
    empty table gives no rows.
    """
    pieces = stored(cut(docs, tokenizer, capacity, end_id), "document_pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = Places.of(plan_fillings(counts, capacity))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = places.find(batch["length"].to_numpy(), batch.pop("number").to_numpy())
            yield batch.assign(sequence_id=sequence, offset=offset)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "number"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number", 64).select(columns).mapInPandas(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack(documents(spark, tables_dir), tokenizer_file())
