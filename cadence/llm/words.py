"""Words of many texts at once, as numpy arrays: where they lie and a 64-bit hash of each."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from cadence.llm.frames import FORGET

#: Space and the control characters from tab to carriage return part words; nothing else does.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: An odd number has an inverse modulo 2**64, so that a hash can be moved to position zero.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    data: np.ndarray  # bytes of all texts, one newline after each
    text_starts: np.ndarray  # first byte of each text, and the end of the last
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # end byte of each word
    first: np.ndarray  # number of the first word of each text, and the count of all words


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


FORGET.append(_powers.cache_clear)


def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    return _powers(base, 1 << max(16, (size - 1).bit_length()))[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(texts: list[bytes]) -> Words:
    """The words of each text: runs of bytes other than ASCII white space."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    space = IS_SPACE[data]
    before = np.concatenate([[True], space[:-1]])
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(space & ~before)
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE,
                 inverse: int = BASE_INVERSE) -> np.ndarray:
    """A polynomial hash of each codes[start:end], the same wherever the same codes stand."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(base, len(codes)), dtype=np.uint64, out=sums[1:])
    back = powers(inverse, len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    return range_hashes(BYTE_CODES[words.data], words.starts, words.ends)
