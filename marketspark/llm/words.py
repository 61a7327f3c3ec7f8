"""Words of whole texts and their 64-bit hashes, for many texts at once.

A word is a run of bytes other than space and the control characters tab to
carriage return. Hashes come from prefix sums over the bytes, so the cost per
text doesn't depend on how many words it has.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 18


class Words(NamedTuple):
    data: bytes  # the texts, one after the other
    begin: np.ndarray  # of each word in data
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]
    offsets: np.ndarray  # where text i begins in data
    beginnings: dict[int, np.ndarray]  # by length in bytes, a hash of each word's beginning

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each bit of a 64-bit number over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    with np.errstate(over="ignore"):
        return tuple(
            np.cumprod(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)], dtype=np.uint64)
            for b in (_BASE, pow(_BASE, -1, 2**64))
        )


def split_words(texts: list[bytes | None], beginnings: tuple[int, ...] = ()) -> Words:
    """Find and hash the words of each text; None has no words.

    ``beginnings`` lists numbers of bytes: for each, the first bytes of every
    word are hashed too, and shorter words as they are.
    """
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    offsets = np.r_[np.int64(0), np.cumsum(sizes)]
    data = b"\n".join([t or b"" for t in texts] + [b""])
    codes = np.frombuffer(data, np.uint8)
    gap = _GAP[codes]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if len(gap) and not gap[0]:
        edges = np.r_[0, edges]
    begin, end = edges[0::2], edges[1::2]
    hashes = np.empty(len(begin), np.uint64)
    short = {length: np.empty(len(begin), np.uint64) for length in beginnings}
    cuts = np.unique(np.r_[np.searchsorted(begin, np.arange(0, len(codes), _PIECE)), len(begin)])
    for i, j in zip(cuts[:-1], cuts[1:]):
        low, high = begin[i], end[j - 1]
        size = high - low
        power, inverse = _powers(1 << max(19, int(size).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_CODES[codes[low:high]] * power[:size], out=sums[1:])
        first = begin[i:j] - low
        hashes[i:j] = mix((sums[end[i:j] - low] - sums[first]) * inverse[first])
        for length, found in short.items():
            until = np.minimum(end[i:j] - low, first + length)
            found[i:j] = mix((sums[until] - sums[first]) * inverse[first] + np.uint64(length))
    return Words(data, begin, end, hashes, np.searchsorted(begin, offsets), offsets, short)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, built by halves."""
    if length == 1:
        return hashes
    n = max(0, len(hashes) - length + 1)
    half = length // 2
    left = window_hashes(hashes, half)
    right = window_hashes(hashes, length - half) if length % 2 else left
    return mix(left[:n] * np.uint64(0xD6E8FEB86659FD93) + right[half : half + n])
