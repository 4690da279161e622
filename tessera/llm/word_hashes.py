"""Vectorised hashes of words and shingles, for operators that work on batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
#: Bytes of text hashed in one go; a batch of texts is cut at document borders.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Parts terms: every ASCII character but letters and digits.
_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly; equal values stay equal and others differ."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about :data:`CHUNK_BYTES`."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= CHUNK_BYTES:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


class Words:
    """The words of several texts: runs of bytes other than ASCII white space.

    ``hashes`` has one value per word of all texts in order; those of text ``i`` are at
    ``first[i]:first[i + 1]``.  ``begin`` and ``end`` are byte positions in ``data``.  With
    ``signs`` all ASCII characters but letters and digits part words.
    """

    def __init__(self, texts: Sequence[bytes], lower: bool = False, signs: bool = False):
        self.data = b" ".join([*texts, b""])
        raw = np.frombuffer(self.data, np.uint8)
        inside = np.concatenate(([False], ~(_SIGN if signs else _SPACE)[raw], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.begin, self.end = edges[::2], edges[1::2]
        if lower:
            raw = _LOWER[raw]
        if len(self.begin):
            length = self.end - self.begin
            powers = np.full(int(length.max()), _BASE, np.uint64)
            powers[0] = 1
            powers = np.multiply.accumulate(powers)
            owner = np.repeat(self.begin, length)
            at = np.flatnonzero(inside[1:-1])
            sums = np.add.reduceat((raw[at].astype(np.uint64) + np.uint64(1)) * powers[at - owner],
                                   np.concatenate(([0], np.cumsum(length)[:-1])))
            self.hashes = mixed(sums + length.astype(np.uint64))
        else:
            self.hashes = np.zeros(0, np.uint64)
        ends = np.cumsum([len(t) + 1 for t in texts]) if len(texts) else np.zeros(0, int)
        self.first = np.concatenate(([0], np.searchsorted(self.begin, ends)))


def shingled(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive values."""
    if len(hashes) < width:
        return hashes[:0]
    total = hashes[: len(hashes) - width + 1].copy()
    for i in range(1, width):
        total = total * _MULTIPLIER + hashes[i: len(hashes) - width + 1 + i]
    return mixed(total)
