"""Hashes of any part of a text in constant time, for whole arrays of places.

The hash of a part is a polynomial in an odd base modulo 2**64.  Running sums
over the text give the hash of every prefix; the difference of two of them,
times the inverse power of where the part starts, is the part's own hash.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {BASE: np.ones(1, np.uint64), pow(BASE, -1, 2**64): np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, at least."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
        _powers[base] = known
    return known


def prefix_hashes(text: np.ndarray) -> np.ndarray:
    """For an array of bytes, what ``part_hashes`` needs; one longer than the text."""
    out = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_VALUES[text] * _power(BASE, len(text))[:len(text)], out=out[1:])
    return out


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def part_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each part from ``starts`` up to ``ends``."""
    inverse = _power(pow(BASE, -1, 2**64), len(prefixes))
    return mix((prefixes[ends] - prefixes[starts]) * inverse[starts])
