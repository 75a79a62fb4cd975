"""How far the vocabulary of each source departs from the other sources of its language.

Terms are counted in numpy, in buckets by length: terms of up to 8 and up to 16
bytes are packed into one or two 64-bit words, which are radix-sorted and
counted by runs; longer ones are sorted as bytes. What leaves a task is one row
for each term of a source, and Spark adds these up.

Shares of terms are whole numbers of billionths, smoothed so that none is zero.
The distance of two shares p and q is the whole part of (p-q)²/(p+q).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import stored

SLICE_BYTES = 8 << 20  # text that is counted at once; a longer text is counted alone
SOURCE_TILE = 64  # sources that are compared with as many others at once
TERM_BLOCK = 2048  # terms over which they are compared at once, on average
SCALE = 1_000_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = ((_LOWER >= 97) & (_LOWER <= 122)) | (_LOWER >= 128)  # bytes of letters, and of all that isn't ASCII


def radix_order(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sort positions by their keys, 16 bits at a time; equal keys keep their order."""
    for shift in range(0, 8 * keys.itemsize, 16):
        digit = (keys >> keys.dtype.type(shift)).astype(np.uint16)
        if len(digit) and (digit != digit[0]).any():
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def count_terms(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
    """Terms of some documents by group: bytes, lengths, group, occurrences and documents of each.

    ``bounds`` are the places in ``data`` where documents start, and the end;
    ``group`` has the group of each document.
    """
    data = _LOWER[data]
    inside = _IN_TERM[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[bounds] = True
    start = np.flatnonzero(inside & edge[:-1])
    length = np.flatnonzero(inside & edge[1:]) + 1 - start
    doc = np.repeat(np.arange(len(group)), np.diff(np.searchsorted(start, bounds)))
    of_group = group[doc]
    padded = np.append(data, np.zeros(16, np.uint8))
    eight_at = np.ndarray(len(data) + 9, ">u8", padded, strides=(1,))

    def packed(rows: np.ndarray, skip: int) -> np.ndarray:
        """Bytes ``skip`` to ``skip + 8`` of the terms as numbers, with zeros after their ends."""
        unused = (8 * np.maximum(8 + skip - length[rows], 0)).astype(np.uint64)
        return eight_at[start[rows] + skip].astype(np.uint64) >> unused << unused

    found = []
    width = np.where(length <= 8, 8, np.where(length <= 16, 16, 1 << np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64)))
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        order = radix_order(np.arange(len(rows)), of_group[rows].astype(np.uint32))
        if w <= 16:
            keys = [packed(rows, skip) for skip in range(0, w, 8)]
            for key in reversed(keys):
                order = radix_order(order, key)
        else:
            keys = [np.array([data[s : s + n].tobytes() for s, n in zip(start[rows], length[rows])], f"S{w}")]
            order = order[np.argsort(keys[0][order], kind="stable")]
        rows = rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = np.diff(of_group[rows]) != 0
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        new_doc = new.copy()
        new_doc[1:] |= np.diff(doc[rows]) != 0
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(rows)))
        found.append((start[rows[first]], length[rows[first]], of_group[rows[first]], n, np.add.reduceat(new_doc, first, dtype=np.int64)))
    if not found:
        return (np.zeros(0, np.uint8), *[np.zeros(0, np.int64)] * 4)
    start, length, *counts = map(np.concatenate, zip(*found))
    place = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
    return data[place], length, *counts


def _strings(data: np.ndarray, length: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(length)).astype(np.int32)
    return pa.StringArray.from_buffers(len(length), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with it) of all documents.

    A term is a run of letters A-Z and characters beyond ASCII, with A-Z in
    lower case. Null texts, languages and sources count as empty ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source, text = (batch.column(c) for c in ("lang", "source", "text"))
            text = text.cast(pa.large_string())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
            keys = pd.MultiIndex.from_arrays([lang.to_pandas(), source.to_pandas()])
            group, names = pd.factorize(keys)
            i = 0
            while i < len(text):
                j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES)))
                j = min(j, len(text))
                part = data[offsets[i] : offsets[j]]
                terms, length, of_group, n, docs = count_terms(part, offsets[i : j + 1] - offsets[i], group[i:j])
                i = j
                if len(n):
                    of_lang, of_source = (pa.array(names.get_level_values(k), pa.string()).take(pa.array(of_group)) for k in (0, 1))
                    columns = [of_lang, of_source, _strings(terms, length), pa.array(n), pa.array(docs)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths. Products may exceed 64 bits, so they are decimals."""
    above = (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", above, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Distances of sources over one block of terms: those of the lower tile to those of the higher one, and back."""
    absent = rows["term"].isna()
    base, held = rows[absent], rows[~absent]
    source = pd.Index(base["source"])
    term, terms = pd.factorize(held["term"])
    shares = np.tile(base["p"].to_numpy(np.int64, na_value=0), (len(terms), 1))
    shares[term, source.get_indexer(held["source"])] = held["p"]
    low = (base["tile"] == rows["low"].iat[0]).to_numpy()
    high = (base["tile"] == rows["high"].iat[0]).to_numpy()
    found = []
    for s in np.flatnonzero(low):
        others = np.flatnonzero(high & (np.arange(len(source)) != s))
        p, q = shares[:, [s]], shares[:, others]
        value = ((p - q) ** 2 // (p + q)).sum(axis=0)
        found.append(pd.DataFrame({"source": source[s], "item": source[others], "value": value}))
        if not low[others].all():
            found.append(pd.DataFrame({"source": source[others], "item": source[s], "value": value}))
    return pd.concat(found).assign(lang=rows["lang"].iat[0])[["lang", "source", "item", "value"]]


def divergence(documents: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Distance of each source to the others of its language, and the terms that set it apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Rows of part ``pair`` have another source as their item and the distance
    summed over all terms that occur in at least ``min_docs`` documents of the
    language (0 if there are none). Rows of part ``term`` have the ``top`` terms
    that are more frequent in the source than in the whole language. Ties rank
    by item. Null texts, languages and sources count as empty ones; repeated
    rows count as often as they occur; other columns are ignored.
    """
    counts = stored(term_counts(documents), "term-counts")
    by_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = stored(by_term.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    held = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-counts")

    of_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    of_source = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    n_sources = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources"))
    sources = sources.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").join(n_sources, "lang").fillna(0)
    tiles, blocks = (F.ceil(F.col(n) / size) for n, size in (("n_sources", SOURCE_TILE), ("terms", TERM_BLOCK)))
    tile = F.pmod(F.xxhash64("source"), tiles).cast("int")
    sources = stored(sources.withColumns({"tiles": tiles, "blocks": F.greatest(blocks, F.lit(1)), "tile": tile}), "sources")

    shares = held.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))

    # each block of terms also has a row for each source, with its share of terms that it lacks
    columns = ["lang", "source", "tile", "tiles", "block", "term", "p"]
    none = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))
    lacking = sources.withColumns({"block": F.explode(F.expr("sequence(0L, blocks - 1)")), "term": F.lit(None).cast("string"), "p": none})
    present = shares.withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))
    dealt = present.select(columns).union(lacking.select(columns)).withColumn("other", F.explode(F.expr("sequence(0, int(tiles) - 1)")))
    dealt = dealt.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("tiles", "other")
    compared = dealt.groupBy("lang", "block", "low", "high").applyInPandas(_compare, "lang string, source string, item string, value long")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    ranking = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(ranking))

    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    above = shares.withColumn("q", q).where("p > q").selectExpr("lang", "source", "term item", "(p - q) * (p - q) div (p + q) value")
    typical = above.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(typical.withColumn("part", F.lit("term")).select(columns))
