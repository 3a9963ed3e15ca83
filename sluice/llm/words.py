"""Vectorised reading of texts inside Spark tasks: words, their hashes and hashes of word windows.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage return.  Texts
arrive as Arrow columns and are worked on in slices of a quarter megabyte, so that memory follows the longest single
text and not the batch.  Equal words, lines and windows have equal 64-bit hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_BASE, _WINDOW_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so they have inverses modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to n."""
    if base not in _powers or len(_powers[base][0]) <= n:
        size = max(n + 1, SLICE_BYTES * 5 // 4)
        _powers[base] = tuple(
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]), dtype=np.uint64)
            for b in (base, pow(base, -1, 1 << 64)))
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """One hash for each range of ``values``, from prefix sums: the cost doesn't depend on the ranges' lengths."""
    power, inverse = _powers_of(base, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Texts:
    """A slice of consecutive texts: ``data`` holds their bytes, a newline after each text.

    ``first`` is the row of the first text in its batch; text i takes ``data[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def rows(self) -> slice:
        return slice(self.first, self.first + len(self))

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return np.diff(sums[self.bounds])

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~WHITE[self.data]

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each word in ``data``."""
        edge = np.diff(self.in_word.view(np.int8), prepend=np.int8(0))
        return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Words of text i are those from word_bounds[i] to word_bounds[i + 1]."""
        return np.searchsorted(self.spans[0], self.bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.hashes_of(*self.spans)

    def hashes_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _range_hashes(_BYTE_VALUES[self.data], starts, ends, _BASE)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each window of ``size`` consecutive words of one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        starts = np.flatnonzero(self.text_of_word[:n] == self.text_of_word[size - 1:])
        return starts, _range_hashes(self.hashes, starts, starts + size, _WINDOW_BASE)

    def run_hashes(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on, past the ends of texts too."""
        starts = np.arange(max(0, len(self.hashes) - size + 1))
        return _range_hashes(self.hashes, starts, starts + size, _WINDOW_BASE)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of each shingle of ``size`` words, in text order; a shorter text with words is one shingle."""
        starts, hashes = self.windows(size)
        text, short = self.text_of_word[starts], np.flatnonzero((self.n_words > 0) & (self.n_words < size))
        if len(short):
            whole = _range_hashes(self.hashes, self.word_bounds[short], self.word_bounds[short + 1], _WINDOW_BASE)
            text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
            order = np.argsort(text, kind="stable")
            text, hashes = text[order], hashes[order]
        return text, hashes

    def stream(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of each text with single spaces between its words and a zero at its end, and where texts start."""
        ends, last = self.spans[1], self.bounds[1:] - 1
        data, keep = self.data.copy(), self.in_word.copy()
        data[ends], keep[ends] = 32, True
        final = ends[self.word_bounds[1:][self.n_words > 0] - 1]
        keep[final] = False
        data[last], keep[last] = 0, True
        return data[keep], np.concatenate([[0], np.cumsum(keep)])[self.bounds]

    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all words, each followed by a space, and where the words start."""
        starts, ends = self.spans
        data, keep = self.data.copy(), self.in_word.copy()
        data[ends], keep[ends] = 32, True
        sizes = ends - starts + 1
        return data[keep], np.cumsum(sizes) - sizes


def earlier(symbols: np.ndarray, depth: int) -> list[np.ndarray]:
    """The symbols 1 to ``depth`` places before each one; a zero, which ends a text, hides what is before it."""
    first = np.zeros(min(1, len(symbols)), symbols.dtype)
    out = [np.concatenate([first, symbols[:-1]])]
    while len(out) < depth:
        before = np.concatenate([first, out[-1][:-1]])
        before[out[-1] == 0] = 0
        out.append(before)
    return out


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(column: pa.Array, limit: int = SLICE_BYTES, lower: bool = False) -> Iterator[Texts]:
    """Slices of whole texts of about ``limit`` bytes; a null text is an empty one.

    ``lower`` turns the letters A to Z into small ones.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        cuts = offsets[row:end + 1] - offsets[row]
        part = data[offsets[row]:offsets[end]]
        yield Texts(row, np.insert(LOWER[part] if lower else part, cuts[1:], 10), cuts + np.arange(len(cuts)))
        row = end


def range_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for the values between each two neighbouring bounds."""
    return _range_hashes(values.astype(np.uint64), bounds[:-1], bounds[1:], _BASE)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return member(keys, twice)


def member(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each key is in a sorted array."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def covered(starts: np.ndarray, size: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in a range of ``size`` from one of the starts."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + size, minlength=n + 1)
    return np.cumsum(change[:n]) > 0
