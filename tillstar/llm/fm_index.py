"""A compressed full-text index over word sequences, vectorised with numpy."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POPULATION = np.array([bin(x).count("1") for x in range(256)], dtype=np.int32)
_BELOW = np.array([(1 << k) - 1 for k in range(8)], dtype=np.uint8)


class _Bits:
    """A bit string that counts its ones before a position."""

    def __init__(self, bits: np.ndarray):
        self.packed = np.append(np.packbits(bits, bitorder="little"), np.uint8(0))
        self.before = np.concatenate([[0], np.cumsum(_POPULATION[self.packed[:-1]])]).astype(np.int32)
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        byte = at >> 3
        return self.before[byte] + _POPULATION[self.packed[byte] & _BELOW[at & 7]]


class WordIndex:
    """Backward search over the Burrows-Wheeler transform of several word
    sequences, kept in a wavelet matrix. ``text`` holds the sequences one after
    the other, each closed by a 0; words are numbered from 1."""

    def __init__(self, text: np.ndarray, longest: int):
        self.text = text
        self.suffixes = self._sorted_suffixes(text, longest)
        last = text[self.suffixes - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for level in reversed(range(max(1, int(text.max(initial=1)).bit_length()))):
            bits = (last >> level) & 1
            self.levels.append((level, _Bits(bits)))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        words = np.arange(len(self.smaller) - 1)
        self.origin = self._down(words, np.zeros(len(words), dtype=np.int64))

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, longest: int) -> np.ndarray:
        """Order of all suffixes, by doubling the number of words compared.
        Every closing 0 differs from the others, so no comparison passes one."""
        closing = text == 0
        rank = text + int(closing.sum())
        rank[closing] = np.arange(int(closing.sum()))
        compared = 1
        while True:
            ahead = np.zeros(len(rank), dtype=np.int64)
            ahead[:-compared] = rank[compared:] + 1
            pair = rank * (len(rank) + int(text.max(initial=0)) + 2) + ahead
            order = np.argsort(pair, kind="stable")
            pair = pair[order]
            rank = np.empty(len(order), dtype=np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
            compared *= 2
            if compared > longest:
                return order

    def _down(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.ones(at)
            at = np.where((word >> level) & 1 == 1, bits.zeros + ones, at - ones)
        return at

    def find(self, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For the runs of ``length`` words of the text at ``start``, the range
        of suffixes that begin with the same words."""
        low, high = np.zeros(len(start), dtype=np.int64), np.full(len(start), len(self.text))
        for back in reversed(range(length)):
            word = self.text[start + back]
            base = self.smaller[word] - self.origin[word]
            low, high = base + self._down(word, low), base + self._down(word, high)
        return low, high
