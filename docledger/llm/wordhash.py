"""Hashes of the words of many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ODD = np.uint64(0xD6E8FEB86659FD93)
#: ASCII blanks end a word.
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII character but letters and digits ends a word.
SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: A fixed random number for each byte value.
BYTE_VALUES = np.random.default_rng(0).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * _ODD
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64, kept for later calls."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 2**20), base)
        known[0] = 1
        _POWERS[int(base)] = known = np.multiply.accumulate(known)
    return known[:n]


_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``values[start:end]``, equal for equal runs wherever they stand."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * powers(_ODD, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, n + 1)[starts])


@dataclass
class Words:
    """All words of some texts: hash, first and last byte, and the text they stand in."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    #: First word of each text, and behind them the number of words.
    bounds: np.ndarray


def hash_words(texts: list[bytes], ends_word: np.ndarray = BLANK) -> Words:
    """Find and hash the words of whole texts."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(~ends_word[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(starts, begins)
    return Words(rolling(BYTE_VALUES[data], starts, ends), starts, ends,
                 np.repeat(np.arange(len(texts)), np.diff(bounds)), bounds)
