"""Fuzzy keys for 23-bit words from the perfect binary Golay code (23, 12, 7).

Every 23-bit word lies within three bits of exactly one codeword, its home.
Two words that differ in one bit either share their home, or each lies three
bits from its own home and four bits from the other's.  So a word's home and
the codewords four bits away from it hold the home of every word next to it.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
BITS, CHECK_BITS = 23, 11


def _syndrome(word: np.ndarray) -> np.ndarray:
    """The remainder of each word, read as a polynomial, by the generator."""
    rest = word.copy()
    for bit in range(BITS - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the step from a word to its home, and to the five codewords four bits away.

    Words nearer than three bits to their home have no codeword four bits
    away that matters; their home stands in those places.
    """
    errors = [sum(1 << i for i in at) for n in range(4) for at in combinations(range(BITS), n)]
    syndromes = _syndrome(np.array(errors))
    home = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    home[syndromes] = errors
    far = np.repeat(home[:, None], 5, axis=1)
    words = np.arange(1 << (BITS - CHECK_BITS)) << CHECK_BITS
    code = words ^ _syndrome(words)
    seven = code[np.bitwise_count(code) == 7]
    for syndrome, error in zip(syndromes, errors):
        if error.bit_count() == 3:
            far[syndrome] = error ^ seven[(seven & error) == error]
    return home, far


def homes(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of each word's home."""
    return (words ^ _tables()[0][_syndrome(words)]) >> CHECK_BITS


def near(words: np.ndarray) -> np.ndarray:
    """Six indices a word: its home and those of all words that differ from it in one bit."""
    home, far = _tables()
    s = _syndrome(words)
    return np.column_stack([words ^ home[s], words[:, None] ^ far[s]]) >> CHECK_BITS
