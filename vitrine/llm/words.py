"""Words and shingles of whole texts as 64-bit hashes.

Texts are handled as UTF-8 bytes in numpy. Only ASCII letters are folded to
lower case, and every byte outside ASCII counts as part of a word, so a word
is the same run of characters whether it is cut from bytes or from text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes of a lower-cased word: letters, digits and everything outside ASCII.
WORD = np.zeros(256, dtype=bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True

# Bytes of a run between white space.
NONSPACE = np.ones(256, dtype=bool)
NONSPACE[[9, 10, 11, 12, 13, 32]] = False

_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value; equal inputs stay equal."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 14)
        _powers[:] = [
            np.cumprod(np.array([1] + [b] * (size - 1), dtype=np.uint64))
            for b in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _powers[0][:n], _powers[1][:n]


def utf8(column: pa.Array) -> Iterator[np.ndarray | None]:
    """The bytes of each string or binary value, without copying; None for null."""
    if isinstance(column, pa.ChunkedArray):
        for chunk in column.chunks:
            yield from utf8(chunk)
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield raw[at[i] : at[i + 1]] if valid[i] else None


def words(data: np.ndarray | None, inside: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of every word; ``inside`` marks the bytes words are made of.

    Long texts are cut between words into pieces of about a megabyte, which
    bounds the working memory per text. No text gives no words.
    """
    if data is None or not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    if len(data) <= _PIECE:
        return _words(data, inside)
    found, at = [], 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        while end < len(data):
            gaps = np.flatnonzero(~inside[LOWER[data[end : end + _PIECE]]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + _PIECE, len(data))
        h, s, e = _words(data[at:end], inside)
        found.append((h, s + at, e + at))
        at = end
    return tuple(np.concatenate(x) for x in zip(*found))


def _words(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low = LOWER[data]
    flags = np.zeros(len(data) + 2, dtype=np.int8)
    flags[1:-1] = inside[low]
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((low + np.uint64(1)) * up, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts, ends


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; empty if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[i : n + i]
    return mix(out)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles; a shorter text that has words counts as one shingle."""
    if 0 < len(hashes) < size:
        return shingles(hashes, len(hashes)) + np.uint64(len(hashes))
    return np.unique(shingles(hashes, size))
