"""Words of many texts at once, as numpy arrays of 64-bit hashes.

The texts of a batch are laid end to end as bytes. One running polynomial sum
over them gives the hash of any stretch, so words, their beginnings and their
endings are hashed without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes hashed at a time; a longer text is cut between words.
SEGMENT = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII but letters and digits; all other characters belong to words.
NOT_WORD = np.ones(256, dtype=bool)
NOT_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SEGMENT + 64), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Stretch:
    """Words of one stretch of bytes: their text number, start and end, and hashes of parts of them."""

    def __init__(self, parts: list[tuple[int, bytes]], separators: np.ndarray):
        data = np.frombuffer(b"\n".join(p for _, p in parts) + b"\n", dtype=np.uint8)
        self.data = _LOWER[data]
        inside = np.concatenate(([False], ~separators[data]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]  # the last byte is a separator, so edges pair up
        begins = np.cumsum([0, *(len(p) + 1 for _, p in parts)])
        self.text = np.array([i for i, _ in parts])[np.searchsorted(begins, self.start, side="right") - 1]
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _power(_INVERSE, len(self.sums))[start])

    def words(self) -> np.ndarray:
        return self.hash(self.start, self.end)

    def beginnings(self, length: int) -> np.ndarray:
        return self.hash(self.start, np.minimum(self.start + length, self.end))

    def endings(self, length: int) -> np.ndarray:
        return self.hash(np.maximum(self.end - length, self.start), self.end)


def stretches(texts: Iterable[str | None], separators: np.ndarray) -> Iterator[Stretch]:
    """The texts in stretches of bounded size, in order; null texts have no words."""
    parts: list[tuple[int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        while len(data) > SEGMENT:
            cut = _cut(data, separators)
            if cut >= len(data):
                break
            if parts:
                yield Stretch(parts, separators)
            yield Stretch([(i, data[:cut])], separators)
            parts, size, data = [], 0, data[cut:]
        if parts and size + len(data) > SEGMENT:
            yield Stretch(parts, separators)
            parts, size = [], 0
        parts.append((i, data))
        size += len(data) + 1
    if parts:
        yield Stretch(parts, separators)


def _cut(data: bytes, separators: np.ndarray) -> int:
    """Where to cut a long text: at the first separator from the segment's size on."""
    for at in range(SEGMENT, len(data), SEGMENT):
        found = np.flatnonzero(separators[np.frombuffer(data[at: at + SEGMENT], dtype=np.uint8)])
        if len(found):
            return at + int(found[0])
    return len(data)


def bounds(owner: np.ndarray, n: int) -> np.ndarray:
    """For sorted owners 0..n-1 of rows: where each one's rows begin, and the end."""
    return np.searchsorted(owner, np.arange(n + 1))
