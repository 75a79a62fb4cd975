"""Near duplicates: documents whose sets of word shingles are alike, and what they reach.

MinHash samples of each set do two jobs. Rows of them are band keys: sets that
share none are not compared. All of them, folded into a bitmap by parity (an odd
sketch), tell how alike two sets are from the number of bits that differ, which
is precise for likely pairs. Pairs that pass both are confirmed on the whole
sets, where that still joins two groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.common import stored
from eventlens.llm.set_links import document_groups
from eventlens.llm.word_shingles import shingle_sets

BANDS, ROWS = 32, 4  # a pair of similarity 0.75 shares no band with probability (1 - 0.75**4)**32 < 1e-5
SAMPLES = 1024  # all are in the sketch; bands have the first ones
SKETCH_BITS = 4096
MARGIN = 0.075  # likely pairs may seem less alike by so much, almost five standard deviations at 0.75

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * 2 + 1
_OFFSETS = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)


def differing_bits(similarity: float) -> float:
    """Expected number of bits in which the sketches of two sets of this similarity differ."""
    return SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def samples(shingle_set: np.ndarray) -> np.ndarray:
    """MinHash samples of a set that isn't empty."""
    keys = (shingle_set >> np.uint64(32)).astype(np.uint32)
    parts = [(keys[i : i + 256, None] * _FACTORS + _OFFSETS).min(axis=0) for i in range(0, len(keys), 256)]
    return np.min(parts, axis=0)


def odd_sketch(minhash: np.ndarray) -> bytes:
    """Bitmap in which each sample has flipped one bit."""
    place = (minhash * np.uint32(0x85EBCA6B) + np.arange(SAMPLES, dtype=np.uint32) * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    return np.packbits(np.bincount(place, minlength=SKETCH_BITS) & 1).tobytes()


def band_keys(minhash: np.ndarray) -> list[int]:
    """One key for each band, different between bands."""
    return [
        xxhash.xxh3_64_intdigest(minhash[k : k + ROWS].tobytes(), seed=k) - (1 << 63) for k in range(0, BANDS * ROWS, ROWS)
    ]


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``node`` (digest of the set), ``keys`` (of its bands) and ``sketch`` of each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch.column("text")):
                minhash = samples(found) if len(found) else None
                own = (xxhash.xxh3_128_digest(found.tobytes()), band_keys(minhash), odd_sketch(minhash)) if len(found) else (None,) * 3
                rows.append((len(found), *own))
            columns = zip((pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()), zip(*rows))
            signed = [pa.array(values, kind) for kind, values in columns]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *signed], schema.names)

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    added = T._parse_datatype_string("n_shingles long, node binary, keys array<bigint>, sketch binary")
    schema = T.StructType([*texts.drop("text").schema, *added])
    return texts.mapInArrow(sign, schema)


def _alike_sketches(percent: int) -> Callable:
    """Passes on pairs whose sketches differ in few bits, those with the fewest first."""
    limit = differing_bits(percent / 100 - MARGIN)

    def of_block(block: pd.DataFrame, sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
        sketch = np.frombuffer(b"".join(block["sketch"]), np.uint64).reshape(len(block), -1)

        def likely(one: int, others: np.ndarray) -> np.ndarray:
            bits = np.bitwise_count(sketch[one] ^ sketch[others]).sum(axis=1, dtype=np.int64)
            order = np.argsort(bits, kind="stable")
            return others[order[: np.searchsorted(bits[order], limit, side="right")]]

        return likely

    return of_block


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` of each row of ``documents``.

    Two documents are linked if their sets share at least ``percent`` per cent
    of the shingles that either has; ``component_id`` is the smallest ``doc_id``
    that links reach. Documents without words are linked with nothing. Repeated
    rows stay. Rows without ``doc_id`` are linked too, but give a component its
    id only where no other row does: then it is null.
    """
    return document_groups(documents, stored(signatures(documents), "signatures"), percent, _alike_sketches(percent))


def without_copies(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The documents that stay: the one with the smallest ``doc_id`` of each group of near duplicates.

    Repeated rows stay once. Of documents without ``doc_id``, those stay that
    are alike to none with one.
    """
    kept = near_duplicates(documents, percent).where(is_kept(F.col("component_id"), F.col("doc_id")))
    kept = kept.select(F.col("doc_id").alias("kept id"), F.col("text_hash").alias("kept hash"))
    # text_hash stands for the text: null ids and repeated ones don't tell rows apart
    hashed = documents.withColumn("text hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("kept id")) & (F.col("text hash") == F.col("kept hash"))
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text hash"]).drop("text hash")


def is_kept(component_id: Column, doc_id: Column) -> Column:
    """Whether a document is the one that stays of its component."""
    return component_id.eqNullSafe(doc_id)
