"""Hashes of word shingles, computed with numpy on the UTF-8 bytes of a text.

Words are maximal runs of bytes outside space, tab, line feed, vertical tab,
form feed and carriage return, after lower-casing A-Z.  A shingle is ``width``
consecutive words; a text of fewer words, but at least one, is a single shingle.
Equal word sequences have equal 64-bit hashes on every machine.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BLOCK = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_block(data: bytes) -> np.ndarray:
    b = np.frombuffer(data, dtype=np.uint8)
    inside = ~_SEPARATOR[b]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    length = ends - starts
    at = np.flatnonzero(inside)
    first = np.cumsum(length) - length
    place = np.arange(len(at)) - np.repeat(first, length)
    powers = np.multiply.accumulate(np.full(int(length.max()), _STEP, dtype=np.uint64))
    return mix(np.add.reduceat(_BYTE[b[at]] * powers[place], first))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order; long texts are hashed in blocks cut between words."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    if len(data) <= _BLOCK:
        return _hash_block(data)
    out, start = [], 0
    while start < len(data):
        end = start + _BLOCK
        while end < len(data) and not _SEPARATOR[data[end]]:
            end += 1
        out.append(_hash_block(data[start:end]))
        start = end
    return np.concatenate(out)


def shingle_hashes(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; empty when it has no words."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for j in range(size):
        total += words[j:len(words) - size + 1 + j] * _PLACE[j]
    return np.unique(mix(total))
