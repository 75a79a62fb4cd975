"""Sets of word shingles of many texts at once, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
LONG_WORD = 256  # bytes from which on a word is hashed on its own
SLICE_BYTES = 4 << 20  # text that is hashed at once; a longer text is hashed alone

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_FACTORS = np.random.default_rng(20).integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _stirred(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= _MIX
    x ^= x >> np.uint64(29)
    return x


def _word_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of each word, from eight bytes at a time."""
    eight_at = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    hashes = length.astype(np.uint64) * _FACTORS[0]
    rows, skip = np.flatnonzero(length < LONG_WORD), 0
    for i in np.flatnonzero(length >= LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[start[i] : start[i] + length[i]].tobytes())
    while len(rows):
        unused = np.maximum(8 + skip - length[rows], 0).astype(np.uint64) << np.uint64(3)
        hashes[rows] = _stirred(hashes[rows] ^ (eight_at[start[rows] + skip].astype(np.uint64) << unused) * _MIX)
        skip += 8
        rows = rows[length[rows] > skip]
    return hashes


def _slice_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles of the texts between these bounds, one text after the other, and how many each has."""
    data = _LOWER[data]
    inside = _IN_WORD[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[bounds] = True
    start = np.flatnonzero(inside & edge[:-1])
    length = np.flatnonzero(inside & edge[1:]) + 1 - start
    first = np.searchsorted(start, bounds)
    n_words = np.diff(first)
    hashes = _word_hashes(data, start, length)

    def mixed(at: np.ndarray | slice, width: int, n: int) -> np.ndarray:
        found = np.full(n, width, np.uint64)
        for k in range(width):
            part = hashes[k : k + n] if isinstance(at, slice) else hashes[at + k]
            found += part * _FACTORS[k]
            found ^= found >> np.uint64(29)
        return found * _MIX

    # texts of fewer words have one shingle, of them all; it stands where their first word does
    full = mixed(slice(None), SHINGLE_WORDS, max(len(hashes) - SHINGLE_WORDS + 1, 0))
    shingles = np.zeros(len(hashes), np.uint64)
    shingles[: len(full)] = full
    for width in range(1, SHINGLE_WORDS):
        at = first[:-1][n_words == width]
        shingles[at] = mixed(at, width, len(at))
    counts = np.where(n_words, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    new = np.zeros(len(hashes), bool)
    for i, n in zip(first[:-1].tolist(), counts.tolist()):
        own = shingles[i : i + n]
        own.sort()
        new[i : i + 1] = n > 0
        new[i + 1 : i + n] = own[1:] != own[:-1]
    ends = np.append(0, np.cumsum(new))[first]
    return shingles[new], np.diff(ends)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Distinct shingles of each text: runs of five words, or all its words if there are fewer.

    Words are what stands between ASCII white space, with A-Z in lower case.
    Null texts and those without words have an empty set.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    sets, i = [], 0
    while i < len(texts):
        j = min(len(texts), max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES))))
        found, counts = _slice_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        sets.extend(np.split(found, np.cumsum(counts)[:-1]))
        i = j
    return sets
