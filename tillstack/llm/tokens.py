"""Hashing the words of many texts at once with numpy.

Texts arrive as Arrow string columns, whose bytes lie in one buffer, so words are found and
hashed without making a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SYMBOL_VALUES = np.random.default_rng(2024).integers(1, 2**63, 260, dtype=np.uint64) | np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

# A-Z count as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Whitespace as in text files: tab to carriage return, and space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# ASCII other than letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_pieces(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, ends) for runs of texts of about ``most_bytes``; nulls count as empty.

    ``ends`` has each text's end in ``bytes``.  A longer text comes alone, never cut.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, ends: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, case of A-Z aside, and the number of words up to each text's end."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = ~separators[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    borders = ends[ends < len(data)]
    starts[borders] |= inside[borders]
    first = np.flatnonzero(starts)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | starts[1:]
    last = np.flatnonzero(stops) + 1
    return range_hashes(LOWER[data], first, last), np.searchsorted(first, ends)


def range_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:stop]`` for every pair; ``data`` holds symbols below 260."""
    if len(_powers[0]) <= len(data):
        size = max(1 << 16, 1 << len(data).bit_length())
        for k, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOL_VALUES[data] * _powers[0][: len(data)], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * _powers[1][starts])
