"""Vectorized hashes of the words and word shingles of a batch of texts.

Words are runs of ASCII letters and digits and of bytes above 0x7F, with A-Z
lower-cased.  Hashes depend on the words alone, so equal words have equal
hashes in every task and on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed at once; longer texts form a chunk of their own.
CHUNK_BYTES = 1 << 22
#: Words longer than this many bytes are hashed one by one.
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, dtype=bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _IS_WORD[_first:_last + 1] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 in groups of about ``CHUNK_BYTES``, each with its first index."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > CHUNK_BYTES:
            yield first, group
            first, group, size = i, [], 0
        group.append(data)
        size += len(data)
    if group:
        yield first, group


def words(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order, and each text's first position in them (one more at the end)."""
    joined = b" ".join(group) + b" "
    data = np.frombuffer(joined, dtype=np.uint8)
    inside = np.concatenate(([False], _IS_WORD[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    sizes = ends - starts
    hashes = np.zeros(len(starts), dtype=np.uint64)
    active = np.flatnonzero(sizes <= LONG_WORD)
    k = 0
    while len(active):
        hashes[active] = (hashes[active] + _LOWER[data[starts[active] + k]] + np.uint64(1)) * _BASE
        k += 1
        active = active[sizes[active] > k]
    for i in np.flatnonzero(sizes > LONG_WORD):
        word = joined[starts[i]:ends[i]].lower()
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    limits = np.cumsum([0, *(len(t) + 1 for t in group)])
    return mix(hashes), np.searchsorted(starts, limits)


def shingle_sets(group: list[bytes], k: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``k`` consecutive words; a shorter text is one shingle, a wordless one none."""
    hashes, at = words(group)
    rolled = np.zeros(max(0, len(hashes) - k + 1), dtype=np.uint64)
    for j in range(k if len(rolled) else 0):
        rolled = rolled * _BASE + hashes[j:j + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= k:
            sets.append(np.unique(rolled[a:b - k + 1]))
        elif b > a:
            short = np.zeros(1, dtype=np.uint64)
            for h in hashes[a:b]:
                short = short * _BASE + h
            sets.append(mix(short + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
