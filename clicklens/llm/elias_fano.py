"""A compact n-gram trie on Elias-Fano sequences, queried in whole arrays."""

from __future__ import annotations

import mmap

import numpy as np


def _mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in an anonymous memory map, which is given back to the system
    as soon as the trie is dropped."""
    if not values.nbytes:
        return values
    room = np.frombuffer(mmap.mmap(-1, values.nbytes), values.dtype).reshape(values.shape)
    room[...] = values
    return room


class EliasFano:
    """A non-decreasing sequence of unsigned 64-bit numbers.

    The low bytes of each number are stored as they are.  The rest is a bit
    vector: a one for each number, and a zero at the end of each group of numbers
    with the same high part.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        spare = max((top // max(self.size, 1)).bit_length(), 1)
        self.low_bytes = min(-(-spare // 8), 7)
        self._shift = np.uint64(8 * self.low_bytes)
        high = (values >> self._shift).astype(np.int64)
        self._groups = (top >> int(self._shift)) + 1
        bits = np.zeros(-(-(self.size + self._groups) // 64) * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        zeros = 64 - bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)
        self._bits = _mapped(np.packbits(bits).reshape(-1, 8))
        self._zeros = _mapped(np.cumsum(zeros) - zeros)  # before each block of 64 bits
        raw = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
        self._low = _mapped(np.ascontiguousarray(raw[:, : self.low_bytes]))

    def _group_end(self, group: np.ndarray) -> np.ndarray:
        """How many numbers have a high part of at most ``group`` (-1: none)."""
        out = np.zeros(len(group), np.int64)
        for at in range(0, len(group), 100_000):
            wanted = group[at : at + 100_000]
            block = np.searchsorted(self._zeros, np.maximum(wanted, 0), "right") - 1
            passed = np.cumsum(1 - np.unpackbits(self._bits[block], axis=1), axis=1, dtype=np.int8)
            inside = np.argmax(passed > (wanted - self._zeros[block])[:, None], axis=1)
            out[at : at + 100_000] = np.where(wanted < 0, 0, block * 64 + inside - wanted)
        return out

    def _low_part(self, index: np.ndarray) -> np.ndarray:
        whole = np.zeros((len(index), 8), np.uint8)
        whole[:, : self.low_bytes] = self._low[index]
        return whole.view("<u8").ravel()

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first number not below each of ``values`` (size if none)."""
        high = np.minimum(values >> self._shift, np.uint64(self._groups)).astype(np.int64)
        inside = high < self._groups
        group = np.where(inside, high, 0)
        first, last = self._group_end(group - 1), self._group_end(group)
        low = values & ((np.uint64(1) << self._shift) - np.uint64(1))
        while (open_ := np.flatnonzero(first < last)).size:
            middle = (first[open_] + last[open_]) // 2
            below = self._low_part(middle) < low[open_]
            first[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
        return np.where(inside, first, self.size)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each of ``values`` (its first place), or -1."""
        at = self.successor(values)
        # the same number has the same group, and there the same low part
        held = np.minimum(at, max(self.size - 1, 0))
        if not self.size:
            return np.full(len(values), -1)
        high = np.minimum(values >> self._shift, np.uint64(self._groups - 1)).astype(np.int64)
        same = (at < self._group_end(high)) & (self._low_part(held) == values & ((np.uint64(1) << self._shift) - np.uint64(1)))
        return np.where(same & (at < self.size), at, -1)


class BigramTrie:
    """Words, below each word the contexts it follows, and a value for each pair.

    A context (32-bit) is stored relative to its word: with the word's rank above
    it, the contexts of all words form one rising sequence, in which a pair is
    found by a successor search.  Values are quantised to steps of 1/4096.
    """

    STEP = 4096

    def __init__(self, words: np.ndarray, word: np.ndarray, context: np.ndarray, value: np.ndarray):
        """``words`` is sorted; ``word`` (a rank in it), ``context`` and ``value``
        describe the pairs, sorted by word and context."""
        self.words = EliasFano(words)
        self.contexts = EliasFano(self._relative(word, context))
        self._lowest = float(value.min()) if len(value) else 0.0
        self._values = _mapped(np.round((value - self._lowest) * self.STEP).astype(np.uint16))

    @staticmethod
    def _relative(word: np.ndarray, context: np.ndarray) -> np.ndarray:
        return (word.astype(np.uint64) << np.uint64(32)) | context.astype(np.uint64)

    def lookup(self, word: np.ndarray, context: np.ndarray, default: np.ndarray) -> np.ndarray:
        """The value of each pair of a word (hash) and a context, or ``default``."""
        rank = self.words.find(word)
        at = self.contexts.find(self._relative(np.maximum(rank, 0), context))
        known = (rank >= 0) & (at >= 0)
        out = default.copy()
        out[known] = self._values[at[known]] / self.STEP + self._lowest
        return out
