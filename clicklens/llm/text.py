"""Vectorised word splitting and hashing for Arrow batches of texts.

A word is a maximal run of bytes other than space and 0x09-0x0D.  Words are
represented by 64-bit hashes; whole batches are hashed with a few numpy
passes, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

# 0 for blanks, 1 for ASCII symbols, 2 for the rest
_KIND = np.array([0 if _BLANK[b] else 2 if b >= 0x80 or chr(b).isalnum() else 1 for b in range(256)], np.uint8)

# powers of an odd number modulo 2^64, and their inverses
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)

SLICE_BYTES = 2_000_000


class Words(NamedTuple):
    """The words of a slice of texts, in order."""

    first_row: int  #: position of the slice's first text in the batch
    n_rows: int
    hashes: np.ndarray  #: uint64, one per word
    rows: np.ndarray  #: the text of each word, counted from ``first_row``


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values (the splitmix64 finaliser)."""
    x = np.asarray(values, np.uint64) + np.uint64((salt * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(256, dtype=np.uint64), 7)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[_BLANK] = 0
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their ``n + 1`` offsets; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def split_words(
    texts: pa.Array | pa.ChunkedArray, fold_case: bool = False, split_symbols: bool = False
) -> Iterator[Words]:
    """Hash every word of ``texts``, in slices of whole texts of about 2 MB.

    ``fold_case`` treats A-Z as a-z; ``split_symbols`` makes runs of ASCII symbols
    words of their own.  Texts without words get no entries.
    """
    if not len(texts):
        return
    data, ends = text_bytes(texts)
    largest = 0
    cuts = [0]
    while cuts[-1] < len(ends) - 1:
        nxt = int(np.searchsorted(ends, ends[cuts[-1]] + SLICE_BYTES, "right")) - 1
        cuts.append(max(nxt, cuts[-1] + 1))
        largest = max(largest, int(ends[cuts[-1]] - ends[cuts[-2]]))
    powers, inverses = _powers(_FACTOR, largest + 1), _powers(_INVERSE, largest + 1)
    codes = _CODES[fold_case]
    for a, b in zip(cuts, cuts[1:]):
        part, starts = data[ends[a] : ends[b]], ends[a:b] - ends[a]
        if not len(part):
            yield Words(a, b - a, np.empty(0, np.uint64), np.empty(0, np.int64))
            continue
        word = ~_BLANK[part]
        begins = word.copy()
        if split_symbols:
            kind = _KIND[part]
            begins[1:] &= kind[1:] != kind[:-1]
        else:
            begins[1:] &= ~word[:-1]
        inner = starts[starts < len(part)]
        begins[inner] = word[inner]  # a text's first byte never continues a word
        at = np.flatnonzero(begins)
        if not len(at):
            yield Words(a, b - a, np.empty(0, np.uint64), np.empty(0, np.int64))
            continue
        terms = codes[part]
        terms *= powers[: len(part)]
        hashes = mix(np.add.reduceat(terms, at) * inverses[at])
        yield Words(a, b - a, hashes, np.searchsorted(starts, at, "right") - 1)


def row_starts(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Offsets (``n_rows + 1``) of each text's words in the word arrays."""
    return np.searchsorted(rows, np.arange(n_rows + 1))
