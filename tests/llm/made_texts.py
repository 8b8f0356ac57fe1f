"""Prose made up for the tests."""

import random


def prose(seed: int, words: int, syllables: str = "an der lo mi ta res un vel kor si pa nu") -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))
