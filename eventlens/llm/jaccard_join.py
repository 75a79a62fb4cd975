"""Exact similarity join of documents on their sets of word shingles, by prefixes under several orders.

If two sets share enough elements, then their first elements under any order of
all elements have some in common: a few in a hundred, among the first quarter or so,
for four fifths. Buckets come from an order that has frequent shingles last, so that
passages which many documents share rarely make a bucket. A set that meets others
in too few of its buckets is alike to none. Sets that do meet must also share
enough first elements under other orders before they are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.common import stored
from eventlens.llm.set_links import common_sizes, document_groups
from eventlens.llm.word_shingles import shingle_sets

COUNTERS = 1 << 18  # shingles are counted together by the upper bits of their hashes
COUNTER_SHIFT = np.uint64(64 - 18)
SIZE_PER_SHARED = 32  # fewer make longer prefixes, of which alike sets share more
ORDERS = np.array([0xE7037ED1A0B428DB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)  # that of products with an odd number


def frequencies(documents: DataFrame) -> np.ndarray:
    """How often the shingles of each counter occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text"))])
            total += np.bincount((found >> COUNTER_SHIFT).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counted = documents.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    counts, total = counted.toPandas(), np.zeros(COUNTERS, np.int64)
    total[counts["counter"]] = counts["n"]
    return total


def prefix_length(size: int, percent: int, shared: int = 1) -> int:
    """Of how many first elements a set shares at least ``shared`` with every set that is alike."""
    return size + (-percent * size) // 100 + shared


def least_shared(size: int) -> int:
    """How many first elements two sets share that are alike, if the smaller one has this size."""
    return size // SIZE_PER_SHARED + 1


def signatures(documents: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``node`` (digest of the set) and ``keys`` (its rarest shingles) of each text."""
    rank = np.minimum(2 * np.log2(frequencies(documents) + 1), 63).astype(np.uint8)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for found in shingle_sets(batch.column("text")):
                sizes.append(len(found))
                nodes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                frequent = rank[(found >> COUNTER_SHIFT).astype(np.int64)].astype(np.uint64) << np.uint64(58)
                ordered = frequent | found * ORDERS[0] >> np.uint64(6)
                n = prefix_length(len(found), percent, least_shared(len(found))) if len(found) else 0
                keys.append(np.partition(ordered, n - 1)[:n].view(np.int64) if n else ordered.view(np.int64))
            signed = pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *signed], schema.names)

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    added = T._parse_datatype_string("n_shingles long, node binary, keys array<bigint>")
    schema = T.StructType([*texts.drop("text").schema, *added])
    return texts.mapInArrow(sign, schema)


def _shared_prefixes(percent: int) -> Callable:
    """Passes on pairs that share enough first elements under each of the further orders."""

    def of_block(block: pd.DataFrame, sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
        lengths = [prefix_length(len(s), percent, least_shared(len(s))) for s in sets]
        least = np.array([least_shared(len(s)) for s in sets])
        first = [[np.sort(np.partition(s * order, n - 1)[:n]) for s, n in zip(sets, lengths)] for order in ORDERS[1:]]

        def likely(one: int, others: np.ndarray) -> np.ndarray:
            for prefixes in first:
                if len(others):
                    common = common_sizes(prefixes[one], [prefixes[j] for j in others])
                    others = others[common >= np.minimum(least[one], least[others])]
            return others

        return likely

    return of_block


def similar_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``documents``.

    Two documents are linked if their sets share at least ``percent`` per cent
    of the shingles that either has, without exception; ``component_id`` is the
    smallest ``doc_id`` that links reach. Null texts and those without words are
    linked with nothing. Repeated rows stay. Rows without ``doc_id`` are linked
    too, but give a component its id only where no other row does: then it is null.
    """
    signed = stored(signatures(documents, percent), "rarest-shingles")
    smallest_alike = F.ceil(percent * F.col("n_shingles") / 100)
    least = F.floor(smallest_alike / SIZE_PER_SHARED) + 1
    return document_groups(documents, signed, percent, _shared_prefixes(percent), least).drop("text_hash")
