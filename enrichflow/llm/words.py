"""Words of many texts at once: boundaries and hashes over Arrow string buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Hashes are polynomials modulo 2**64 over random byte values, so one
cumulative sum serves all words of a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BLOCK = 1 << 19
_MASK = (1 << 64) - 1


@dataclass
class Words:
    data: np.ndarray    # bytes of all texts, one after another
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    first: np.ndarray   # first word of each text, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of at most max_bytes of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(total, total[i] + max_bytes, "right")) - 1)
        yield i, j
        i = j


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column (null: none) and each text's offset in them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inside = ~SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words end where a text ends
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Hashes of words and of windows of words; another seed gives independent hashes."""

    def __init__(self, seed: int = 1, fold_case: bool = False):
        random = np.random.default_rng(seed)
        self.values = random.integers(1, 1 << 63, 256, dtype=np.uint64)
        if fold_case:
            self.values = self.values[LOWER]
        self.base = int(random.integers(1 << 61, 1 << 62)) * 2 + 1
        self.steps = random.integers(1 << 61, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers = self._powers(self.base)
        self.inverse = self._powers(pow(self.base, -1, 1 << 64))

    @staticmethod
    def _powers(base: int) -> np.ndarray:
        out = np.full(_BLOCK + 1, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    def words(self, words: Words) -> np.ndarray:
        out = np.empty(len(words.starts), np.uint64)
        i = 0
        while i < len(out):
            at = words.starts[i]
            j = int(np.searchsorted(words.ends, at + _BLOCK, "right"))
            if j <= i:
                out[i] = self._long_word(words.data[at:words.ends[i]])
                i += 1
                continue
            codes = self.values[words.data[at:words.ends[j - 1]]]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.powers[:len(codes)], dtype=np.uint64)])
            out[i:j] = (sums[words.ends[i:j] - at] - sums[words.starts[i:j] - at]) * self.inverse[words.starts[i:j] - at]
            i = j
        return mix(out)

    def _long_word(self, data: np.ndarray) -> int:
        total = 0
        for at in range(0, len(data), _BLOCK):
            codes = self.values[data[at:at + _BLOCK]]
            part = int(np.sum(codes * self.powers[:len(codes)], dtype=np.uint64))
            total += part * pow(self.base, at, 1 << 64)
        return total & _MASK

    def windows(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """A hash for each run of ``size`` successive words, text borders ignored."""
        n = max(0, len(hashes) - size + 1)
        out = np.full(n, size, np.uint64)
        for k in range(size):
            out += hashes[k:k + n] * self.steps[k]
        return mix(out)


def window_starts(words: Words, size: int) -> np.ndarray:
    """The first words of all windows of ``size`` words that lie within one text."""
    n = max(0, len(words.starts) - size + 1)
    inside = np.ones(n, bool)
    for k in range(1, size):
        borders = words.first[1:-1] - k
        inside[borders[(borders >= 0) & (borders < n)]] = False
    return np.flatnonzero(inside)
