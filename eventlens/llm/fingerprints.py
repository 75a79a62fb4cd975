"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, the phrases into phrases of phrases, and so on.
Deterministic coin tossing sets the borders: each symbol gets a small label from
the lowest bit in which it differs from the one before, again and again, and a
phrase starts where the label is larger than both its neighbours. A border thus
depends on a few symbols around it only, so equal passages get equal phrase
names inside, wherever they stand. A fingerprint has MinHash samples of the
names; the share of equal samples tells how many phrases two texts have in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLES = 128  # one byte of the fingerprint each
FIRST_LEVEL = 2  # names of lower levels stand for a few characters, which most texts share
PARSED_CHARS = 100_000  # characters that are parsed together
TOSSES = 4  # 64-bit names get labels below 128, 14, 8 and 6

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * 2 + 1
_OFFSETS = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_PLACES = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) * 2 + 1  # phrases are much shorter


def _mixed(x: np.ndarray) -> np.ndarray:
    """Names whose every bit depends on all bits of ``x``."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ x >> np.uint64(33)


def _without_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run of one name as one name of its own, so that neighbours in a text differ."""
    changes = np.concatenate(([True], names[1:] != names[:-1]))
    changes[first] = True
    starts = np.flatnonzero(changes)
    lengths = np.diff(np.append(starts, len(names))).astype(np.uint64)
    runs = np.where(lengths > 1, _mixed(names[starts] + lengths * np.uint64(0x9E3779B97F4A7C15)), names[starts])
    return runs, np.searchsorted(starts, first)


def phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of some texts, one after the other; ``first`` has where each text begins."""
    names, first = _without_runs(names, first)
    label, last = names, np.append(first[1:], len(names)) - 1
    for _ in range(TOSSES):
        before = np.roll(label, 1)
        before[first] = ~label[first]
        differ = label ^ before
        lowest = differ & (~differ + np.uint64(1))
        place = np.bitwise_count(lowest - np.uint64(1)).astype(np.uint64)
        label = place * np.uint64(2) + (label >> place & np.uint64(1))
    after = np.roll(label, -1)
    after[last] = np.uint64(0xFF)
    border = (label > np.roll(label, 1)) & (label > after)
    border[first] = True
    starts = np.flatnonzero(border)
    place = np.arange(len(names)) - np.repeat(starts, np.diff(np.append(starts, len(names))))
    return _mixed(np.add.reduceat(names * _PLACES[place % len(_PLACES)], starts)), np.searchsorted(starts, first)


def phrase_names(texts: list[str]) -> list[np.ndarray]:
    """Names of all levels from FIRST_LEVEL on, up to the one name of the whole text, of each text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    left = np.flatnonzero(sizes)  # texts that aren't one name yet
    if not len(left):
        return [np.zeros(0, np.uint64)] * len(texts)
    characters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    names, first = _mixed(characters.astype(np.uint64) + np.uint64(1)), np.cumsum(sizes[left]) - sizes[left]
    found, owners, level = [], [], 0
    while len(left):
        (names, first), level = phrases(names, first), level + 1
        if level >= FIRST_LEVEL:
            n = np.diff(np.append(first, len(names)))
            found.append(names)
            owners.append(np.repeat(left, n))
            names, left, n = names[np.repeat(n > 1, n)], left[n > 1], n[n > 1]
            first = np.cumsum(n) - n
    owner = np.concatenate(owners)
    ordered = np.concatenate(found)[np.argsort(owner, kind="stable")]
    return np.split(ordered, np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])


def _samples(names: np.ndarray) -> str:
    if not len(names):
        return "00" * SAMPLES
    keys = (names >> np.uint64(32)).astype(np.uint32)
    least = np.min([(keys[i : i + 1024, None] * _FACTORS + _OFFSETS).min(axis=0) for i in range(0, len(keys), 1024)], axis=0)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes().hex()


def fingerprint(texts: list[str]) -> list[str]:
    """Fingerprint of each text in hexadecimal digits; equal texts have equal ones."""
    found: list[str] = []
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > PARSED_CHARS or i + 1 == len(texts):
            found.extend(map(_samples, phrase_names(texts[begin : i + 1])))
            begin, size = i + 1, 0
    return found


def fingerprints(text: Column) -> Column:
    """Fingerprint of each whole text; null counts as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprint(texts.tolist()), dtype=object)

    return of(F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the phrases of two texts that both have, from 0 to 1; null if a fingerprint is."""

    @F.pandas_udf("double")
    def share(x: pd.Series, y: pd.Series) -> pd.Series:
        known = (x.notna() & y.notna()).to_numpy()
        left, right = (np.frombuffer(bytes.fromhex("".join(s[known])), np.uint8).reshape(-1, SAMPLES) for s in (x, y))
        equal = (left == right).mean(axis=1)
        result = np.full(len(x), None, object)
        result[known] = np.clip((equal - 1 / 256) / (1 - 1 / 256), 0, 1)  # unlike bytes agree now and then
        return pd.Series(result)

    return share(a, b)
