"""Word and shingle hashes of whole Arrow text columns, computed with array arithmetic.

A word's hash is a polynomial of its bytes modulo 2**64, mixed afterwards. Two different words,
or two different shingles, share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
CHUNK_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes the words of texts; ASCII letters count alike in either case.

    ``separators`` are the bytes between words.
    """

    def __init__(self, separators: bytes = SPACES):
        values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
        values[65:91] = values[97:123]
        self._space = np.zeros(256, bool)
        self._space[list(separators)] = True
        values[self._space] = 0
        self._values = values
        self._powers = np.ones(1, np.uint64)

    def _power_table(self, size: int) -> np.ndarray:
        if len(self._powers) < size:
            steps = np.full(max(size, 2 * len(self._powers)), _ODD, np.uint64)
            steps[0] = 1
            self._powers = np.multiply.accumulate(steps)
        return self._powers

    def chunks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (first row, word hashes, word bounds, word starts) for runs of rows.

        Row ``first + i`` has the words ``bounds[i]:bounds[i + 1]``; a null text has none.
        ``starts`` are byte positions from the start of the run's first text.
        """
        texts = texts.cast(pa.large_string())
        if not len(texts):
            return
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        row = 0
        while row < len(texts):
            end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
            end = min(max(end, row + 1), len(texts))
            hashes, bounds, starts = self._words(data[offsets[row]:offsets[end]],
                                                 offsets[row:end + 1] - offsets[row])
            yield row, hashes, bounds, starts
            row = end

    def _words(self, data: np.ndarray, offsets: np.ndarray):
        space = self._space[data]
        begins = np.ones(len(data), bool)
        begins[1:] = space[:-1]
        begins[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(begins & ~space)
        if not len(starts):
            return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), starts
        first = starts[0]
        within = np.arange(first, len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
        values = self._values[data[first:]] * self._power_table(int(within.max()) + 1)[within]
        hashes = mix(np.add.reduceat(values, starts - first))
        return hashes, np.searchsorted(starts, offsets), starts


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, by the position of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    factor = _ODD
    for i in range(size):
        total += words[i:i + n] * factor
        factor = mix(np.array([factor]))[0] | np.uint64(1)
    return mix(total)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row; with fewer words than ``size``, the
    whole sequence is the only shingle."""
    runs = windows(words, size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            part = np.sort(runs[a:b - size + 1])
            keep = np.ones(len(part), bool)
            np.not_equal(part[1:], part[:-1], out=keep[1:])
            yield part[keep]
        else:
            yield windows(words[a:b], b - a) if b > a else words[a:b]
