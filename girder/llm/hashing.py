"""Vectorised 64-bit hashes of words and of runs of words.

Words are maximal runs of bytes other than the six ASCII white-space
characters, so UTF-8 text can be hashed without decoding it.
"""

from __future__ import annotations

import re

import numpy as np

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
NEXT_SEPARATOR = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes hashed at once, so that a very long text needs little more memory than its words.
PIECE = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


OFFSET, LAST_SHIFT = np.uint64(0x632BE59BD9B4E019), np.uint64(31)
STEPS = ((np.uint64(30), np.uint64(0xBF58476D1CE4E5B9)), (np.uint64(27), np.uint64(0x94D049BB133111EB)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = values.astype(np.uint64)
    x += OFFSET
    for shift, factor in STEPS:
        x ^= x >> shift
        x *= factor
    x ^= x >> LAST_SHIFT
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted values without repeats."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


#: A random value per byte; in the second table capital letters count as small ones.
BYTE_VALUES = mix(np.arange(256))
FOLDED_VALUES = BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        factors = np.full(max(n, 2 * len(known)), base, np.uint64)
        factors[0] = 1
        _powers[base] = known = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]``, equal for equal runs wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes, fold_case: bool = False) -> np.ndarray:
    """One hash per word of a UTF-8 text; ``fold_case`` lower-cases A to Z."""
    table = FOLDED_VALUES if fold_case else BYTE_VALUES
    found, at = [], 0
    while at < len(text):
        cut = NEXT_SEPARATOR.search(text, at + PIECE)
        stop = cut.start() if cut else len(text)
        data = np.frombuffer(text, np.uint8, stop - at, at)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~SEPARATOR.take(data)
        edges = np.flatnonzero(np.diff(inside))
        found.append(_runs(table.take(data), edges[::2], edges[1::2]))
        at = stop
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words."""
    starts = np.arange(max(0, len(words) - width + 1))
    return _runs(words, starts, starts + width)
