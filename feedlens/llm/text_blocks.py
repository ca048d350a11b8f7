"""Words, lines and hashes of many texts at once, computed on the UTF-8 bytes of Arrow string arrays.

Texts are taken in blocks of a few hundred kilobytes so that a task's memory does not grow with its
input; only a text longer than a block makes its block longer. Words are maximal runs of
bytes other than blank, tab, line feed, vertical tab, form feed and carriage return; none of
these can be part of a longer UTF-8 character. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 256 << 10

_BASE = 0x9E3779B97F4A7C55  # any odd number will do: it must have an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all 64 bits (a bijection)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept between calls."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES * 2)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class TextBlock:
    """Consecutive texts ``first`` .. ``first + n - 1`` of an array, as one byte string."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first = first
        self.data = data
        self.bounds = bounds
        self.n = len(bounds) - 1
        self._prefix = None
        self._words = None

    def lower(self) -> "TextBlock":
        """The same texts with the letters A-Z in lower case."""
        return TextBlock(self.first, _LOWER[self.data], self.bounds)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Bytes of each text for which ``mask`` holds."""
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def text_of(self, position: np.ndarray) -> np.ndarray:
        """Index within the block of the text that holds each byte position."""
        return np.searchsorted(self.bounds, position, side="right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
        power, inverse = _power_tables(len(self.data) + 1)
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * power[:-1], out=self._prefix[1:])
        return mix((self._prefix[end] - self._prefix[start]) * inverse[start])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the index within the block of its text."""
        if self._words is None:
            inside = ~_IS_SPACE[self.data]
            opens, closes = inside.copy(), inside.copy()
            opens[1:] &= ~inside[:-1]
            closes[:-1] &= ~inside[1:]
            edges = self.bounds[1:-1]
            edges = edges[(edges > 0) & (edges < len(inside))]
            opens[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
            start = np.flatnonzero(opens)
            self._words = start, np.flatnonzero(closes) + 1, self.text_of(start)
        return self._words

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end (before the line feed) of every line, and the index of its text."""
        feeds = np.flatnonzero(self.data == 10)
        text = np.concatenate([np.arange(self.n), self.text_of(feeds)])
        start = np.concatenate([self.bounds[:-1], feeds + 1])
        order = np.lexsort((start, text))
        end = np.concatenate([feeds, self.bounds[1:]])
        end = end[np.lexsort((end, np.concatenate([self.text_of(feeds), np.arange(self.n)])))]
        return start[order], end, text[order]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow string array into blocks of about ``block_bytes`` bytes of whole texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def word_runs(hashes: np.ndarray, text: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words within one text, and the index of its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k:len(hashes) - n + 1 + k]
    first = np.flatnonzero(text[:len(text) - n + 1] == text[n - 1:])
    return mix(total[first]), first


def within_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that also tell the texts of a block apart, so that one sort finds repeats within a text."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(_BASE))
