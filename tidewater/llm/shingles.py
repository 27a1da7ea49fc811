"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)  # a number for each byte
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLANK = np.isin(np.arange(256), (32, 9, 10, 11, 12, 13))
AT_ONCE = 1 << 19  # characters hashed at once, about; each takes some fifty bytes meanwhile


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of all texts, with A-Z in lower case, and where each text's words begin."""
    raw = [t.encode("utf-8", "replace").translate(LOWER) for t in texts]
    data = np.frombuffer(b" ".join([b"", *raw, b""]), dtype=np.uint8)
    blank = BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers(BASE, len(data)), dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
    edges = np.cumsum([0, *(len(r) + 1 for r in raw)])
    return hashes, np.searchsorted(starts, edges)


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, ascending. A shorter text has its whole word sequence as the
    only one, and a text without words has none."""
    runs = np.cumsum([0, *map(len, texts)])[:-1] // AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(texts)]
    return [s for lo, hi in zip(edges, edges[1:]) for s in _sets_at_once(texts[lo:hi], width)]


def _sets_at_once(texts: list[str], width: int) -> list[np.ndarray]:
    words, edges = word_hashes(texts)
    runs = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        runs[:max(len(words) - k, 0)] = runs[:max(len(words) - k, 0)] * BASE + words[k:]
    runs = mixed(runs)
    sets = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(runs[a:b - width + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = np.uint64((int(whole) * int(BASE) + int(w)) & 0xFFFFFFFFFFFFFFFF)
            sets.append(np.array([whole], dtype=np.uint64))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def set_number(shingles: np.ndarray) -> int:
    """A number for a whole set, as a signed 64-bit integer."""
    return int(np.add.reduce(mixed(shingles + BASE), dtype=np.uint64).astype(np.int64))
