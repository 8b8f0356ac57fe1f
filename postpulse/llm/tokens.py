"""Token ids of texts by a public tokenizer that drops white space."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np

WORD_TOKENIZER = "word_bpe_49k.json"
#: Pieces that a worker remembers; beyond it forgets the later half, as common pieces come early.
REMEMBERED_PIECES = 500_000
SLAB_CHARACTERS = 2_000_000
JOINED_PIECES = 100


def tokenizer_file(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slabs(texts: Iterable[str], characters: int = SLAB_CHARACTERS) -> Iterator[list[str]]:
    """The texts in order, in lists of a bounded total length (or one longer text)."""
    slab, size = [], 0
    for text in texts:
        if slab and size + len(text) > characters:
            yield slab
            slab, size = [], 0
        slab.append(text)
        size += len(text)
    if slab:
        yield slab


class Encoder(dict):
    """Encodes whole texts, and each distinct piece between spaces only once.

    For tokenizers whose tokens never cross white space, the ids of a text are
    those of its pieces in a row. The dictionary maps a piece to its row in
    ``first`` and ``count``, which say where its ids lie in ``ids``.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        special = [(i, str(t.content)) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.mark_id, self.mark = special[-1] if special else (None, None)
        self.waiting: list[str] = []
        self.first, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def forget(self, kept: int) -> None:
        """Keep only the first pieces."""
        pieces = list(itertools.islice(self, kept))
        self.clear()
        self.update(zip(pieces, range(kept)))
        self.first, self.count = self.first[:kept].copy(), self.count[:kept].copy()
        self.ids = self.ids[: self.count.sum()].copy()

    def __missing__(self, piece: str) -> int:
        self[piece] = row = len(self)
        self.waiting.append(piece)
        return row

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        if len(self) > REMEMBERED_PIECES:
            self.forget(REMEMBERED_PIECES // 2)
        rows = [np.fromiter(map(self.__getitem__, text.replace("\n", " ").split(" ")), np.int64) for text in texts]
        if self.waiting:
            count, ids = self._new_ids(self.waiting)
            self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
            self.count = np.concatenate([self.count, count])
            self.ids = np.concatenate([self.ids, ids])
            self.waiting = []
        return [self._ids(r) for r in rows]

    def _new_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each piece's number of ids, and the ids of all pieces in a row. Pieces are encoded many at a time, parted by a special token, which ends a text
        as far as the tokenizer is concerned."""
        if self.mark is None or any(self.mark in piece for piece in pieces):
            found = [e.ids for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]
            return np.array([len(ids) for ids in found], np.int64), np.array(list(itertools.chain(*found)), np.uint32)
        joined = [self.mark.join([*pieces[i : i + JOINED_PIECES], ""]) for i in range(0, len(pieces), JOINED_PIECES)]
        encodings = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(encoding.ids, np.uint32) for encoding in encodings])
        is_mark = ids == self.mark_id
        return np.diff(np.flatnonzero(is_mark), prepend=-1) - 1, ids[~is_mark]

    def _ids(self, rows: np.ndarray) -> np.ndarray:
        count = self.count[rows]
        ends = np.cumsum(count)
        return self.ids[np.arange(ends[-1]) + np.repeat(self.first[rows] - ends + count, count)]


@functools.cache
def encoder(path: str) -> Encoder:
    """The worker's encoder, which later tasks go on using."""
    return Encoder(path)


def encode_texts(texts: Iterable[str | None], tokenizer: str, end_id: int) -> Iterator[np.ndarray]:
    """The ids of each text and ``end_id`` after them; a null text counts as empty."""
    for slab in slabs(text if isinstance(text, str) else "" for text in texts):
        for ids in encoder(tokenizer).encode(slab):
            yield np.append(ids, np.uint32(end_id))
