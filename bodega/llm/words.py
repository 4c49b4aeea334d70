"""Words and word shingles of whole texts as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE = 5
_BASE = 0xD1342543DE82EF95
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: A random 64-bit value for each byte.
_BYTES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 17)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(31))


class Bytes:
    """Hashes of any stretch of a byte string in constant time each."""

    def __init__(self, raw: bytes) -> None:
        self.raw = np.frombuffer(raw, np.uint8)
        up, self.down = powers(len(raw) + 1)
        self.sums = np.concatenate([[np.uint64(0)],
                                    np.cumsum(_BYTES[self.raw] * up[:-1], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts]
                   + (ends - starts).astype(np.uint64))


def split_words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than space, tab to return."""
    data = np.frombuffer(raw, np.uint8)
    solid = np.concatenate([[False], ~((data == 32) | ((data >= 9) & (data <= 13))), [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, A-Z in lower case, with their byte starts and ends."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    starts, ends = split_words(raw)
    return Bytes(raw).hashes(starts, ends), starts, ends


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash for each run of five words; fewer words make one, none make none."""
    width = min(len(words), SHINGLE)
    if not width:
        return words
    value = np.full(len(words) - width + 1, width, np.uint64)
    for j in range(width):
        value = mix(value * _MIX + words[j:len(words) - width + 1 + j])
    return value


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a whole text, sorted."""
    return np.unique(shingles(word_hashes(text)[0]))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each stretch of equal neighbours."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.concatenate([[0], cuts]), np.concatenate([cuts - 1, [len(values) - 1]])


def merged(spans: list) -> list[tuple[int, int]]:
    """Half-open spans in order, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((int(a), int(b)) for a, b in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
