"""Token ids of a corpus in compressed files: canonical Huffman codes with bit-offset checkpoints.

A written folder holds two tables. ``codebook`` has the code length of each id;
canonical codes follow from the lengths alone. ``frames`` has the documents in
ascending ``doc_id`` order, some thousand to a frame: their ids as one bit
string, and the bit offset of every block of ``BLOCK`` ids. Blocks are decoded
independently, all blocks of a frame side by side by table lookups.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import split_words, stored

MAX_CODE_BITS = 18  # a lookup table for decoding has 2**18 entries
BLOCK = 256  # ids between two checkpoints
FRAME_IDS = 1 << 20  # a frame ends with the document that reaches so many ids
MAX_WORDS = 500_000  # a worker that has encoded more words forgets them
MAX_WORD_CHARS = 64  # longer words are encoded but not kept
TEXTS = 2048  # encoded together
WORDS = 20_000  # new words encoded together

_LETTERS = "[A-Za-zÀ-ÖØ-öø-įıĲ-ɏ]+"  # without İ, whose lower case ends with a combining dot
_WORD = rf"^(?P<letters>{_LETTERS})(?P<marks>[!-/:-@\[-`{{-~]*)$"
NOTHING = pa.scalar(b"", pa.large_binary())

FRAMES = "start long, doc_ids array<bigint>, lengths array<bigint>, checkpoints array<bigint>, payload binary"
FRAME_TYPES = {
    "start": pa.int64(),
    "doc_ids": pa.list_(pa.int64()),
    "lengths": pa.list_(pa.int64()),
    "checkpoints": pa.list_(pa.int64()),
    "payload": pa.binary(),
}


class WordEncoder(dict):
    """Ids of words by the tokenizers library, as little-endian 32-bit integers.

    For tokenizers that drop white space and cut at it, so that a text's ids
    are those of its words. If the tokenizer also lower-cases words, cuts marks
    off them and has tokens of its own for their ends, new words of plain
    letters are encoded many at a time, in lower case.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        probe = "Ab, a\nb  12"
        if self.encode(probe) != b"".join(map(self.encode, probe.split())):
            raise ValueError(f"{path}: white space matters to this tokenizer")
        self.by_letters = Tokenizer(self.tokenizer.model)  # without the steps that plain words don't need
        cut = pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.by_letters.pre_tokenizer = pre_tokenizers.Sequence(list(cut))
        vocabulary, suffix = self.by_letters.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        probes = [c for c in map(chr, range(0x250)) if re.fullmatch(_LETTERS, c)] + ["Words", "ÉTÉ"]
        found = self._letters([p.lower() for p in probes]) if suffix else []
        self.plain = found == [self.encode(p) for p in probes] and self.encode("a.,") == self.encode("a") + self.encode(".,")

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _each(self, words: list[str]) -> list[bytes]:
        return [self.encode(w) for w in words]

    def _letters(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words of plain letters."""
        found = []
        for i in range(0, len(words), WORDS):
            joined = self.by_letters.encode_batch_fast([" ".join(words[i : i + WORDS])], add_special_tokens=False)
            ids = np.array(joined[0].ids, "<u4")
            ends = [0, *(4 * np.flatnonzero(self.is_last[ids]) + 4).tolist()]
            data = ids.tobytes()
            found += [data[a:b] for a, b in zip(ends, ends[1:])]
        return found

    def _ids(self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> pa.Array:
        """Ids of each word, where ``encode`` finds those of new words. Null stays null."""
        if len(self) > MAX_WORDS:
            self.clear()
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self]
        self.update(zip(new, encode(new), strict=True))
        ids = pa.array([self[w] for w in distinct], pa.large_binary()).take(coded.indices)
        for word in new:
            if len(word) > MAX_WORD_CHARS:
                del self[word]
        return ids

    def texts(self, texts: pa.Array) -> pa.Array:
        """Ids of whole texts, cut at spaces and line ends only."""
        words, numbers, ends = split_words(pc.replace_substring(texts, "\n", " "))
        if self.plain:
            letters, marks = pc.extract_regex(words, _WORD).flatten()  # null for other words
            others = self._ids(pc.if_else(letters.is_valid(), None, words), self._each)
            marked = self._ids(pc.utf8_lower(letters), self._letters), self._ids(marks, self._each), NOTHING
            ids = pc.coalesce(pc.binary_join_element_wise(*marked), others)
        else:
            ids = self._ids(words, self._each)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.take(numbers)), NOTHING)

    def text(self, text: str) -> bytes:
        return self.texts(pa.array([text]))[0].as_py()


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encoded(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``ids`` of each document, ending with ``end_id``, stored in ascending ``doc_id`` order.

    A ``part`` is a range of ``doc_id``; ``before`` counts the ids of its earlier
    documents. Null and empty texts have the end id alone.
    """
    end = pa.scalar(np.array([end_id], "<u4").tobytes(), pa.large_binary())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            texts = _encoder(tokenizer_path).texts(batch.column("text").fill_null(""))
            rows = pc.binary_join_element_wise(texts, end, NOTHING)
            sizes = pc.binary_length(rows).to_numpy() // 4
            before = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            columns = [batch.column("part"), batch.column("doc_id"), pa.array(before), rows.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "before", "ids"])

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(partitions, F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
        .withColumn("part", F.spark_partition_id())
    )
    return stored(ordered.mapInArrow(encode, "part int, doc_id long, before long, ids binary"), "token-ids")


def id_counts(ids: DataFrame) -> dict[int, int]:
    """How often each id occurs in all documents: at most one entry for each id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"))
            total, found = sorted((total, found), key=len)
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = ids.select("ids").mapInArrow(count, "id long, n long")
    return {r["id"]: r["n"] for r in counts.groupBy("id").agg(F.sum("n").alias("n")).collect()}


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Bits of an optimal prefix code for symbols of these counts, none longer than ``max_bits``.

    Package-merge: at each of ``max_bits`` levels, symbols are merged by weight
    with the pairs of the level before; how many symbols the cheapest choice
    takes at each level gives the lengths.
    """
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols need more than {max_bits} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    items, from_leaf = leaves, []
    for level in range(max_bits):
        if level:
            pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
            items = np.concatenate((leaves, pairs))
        by_weight = np.argsort(items, kind="stable")
        items = items[by_weight]
        from_leaf.append(by_weight < n)
    bits, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(from_leaf):
        n_leaves = int(is_leaf[:take].sum())
        bits[:n_leaves] += 1
        take = 2 * (take - n_leaves)
    lengths = np.empty(n, np.int64)
    lengths[order] = bits
    return lengths


class Codebook:
    """Canonical codes: shorter ones first, those of one length in the order of the ids."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        self.ids, self.bits = np.asarray(ids, np.int64)[order], np.asarray(bits, np.int64)[order]
        self.longest = int(self.bits[-1]) if len(self.bits) else 1
        spans = 1 << (self.longest - self.bits)
        first = np.cumsum(spans) - spans
        size = int(self.ids.max()) + 1 if len(self.ids) else 0
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[self.ids] = first >> (self.longest - self.bits)
        self.length[self.ids] = self.bits
        self.id_at = np.repeat(self.ids, spans).astype("<u4")
        self.bits_at = np.repeat(self.bits, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit string of some ids, and the bit offset of every block."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        length = self.length[ids]
        offset = np.cumsum(length) - length
        word = offset >> 5
        shifted = self.code[ids] << (64 - length - (offset & 31)).astype(np.uint64)
        starts = np.flatnonzero(np.diff(word, prepend=-1))  # codes are shorter than a word, so each word has one
        packed = np.zeros(word[-1] + 2, np.uint64)
        packed[:-1] = np.add.reduceat(shifted >> np.uint64(32), starts)
        packed[1:] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), starts)
        return packed.astype(">u4").tobytes()[: (int(offset[-1] + length[-1]) + 7) // 8], offset[::BLOCK]

    def decode(self, payload: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a bit string, all blocks side by side."""
        raw = np.frombuffer(payload + bytes(8), np.uint8).astype(np.int64)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at, last = np.array(checkpoints, np.int64), len(window) - 1
        ids = np.empty((BLOCK, len(at)), "<u4")
        for k in range(min(BLOCK, n)):
            key = window[np.minimum(at >> 3, last)] >> (32 - self.longest - (at & 7)) & (1 << self.longest) - 1
            np.take(self.id_at, key, out=ids[k], mode="clip")
            at += np.take(self.bits_at, key, mode="clip")
        return ids.T.reshape(-1)[:n]


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Write the token ids of all documents to a new folder, in ascending order of ``doc_id``.

    Each text is encoded whole, without special tokens, and followed by
    ``end_id``. Repeated rows are written as often as they occur; a null
    ``doc_id`` comes first.
    """
    spark = documents.sparkSession
    ids = encoded(documents, tokenizer_path, end_id)
    counts = id_counts(ids)
    symbols = np.array(sorted(counts), np.int64)
    bits = code_lengths(np.array([counts[i] for i in symbols], np.int64))
    codes = list(zip(symbols.tolist(), bits.tolist()))
    spark.createDataFrame(codes, "id long, bits long").coalesce(1).write.parquet(f"{folder}/codebook")
    sizes = ids.groupBy("part").agg(F.max(F.col("before") + F.octet_length("ids") / 4).cast("long").alias("n"))
    starts, total = {}, 0
    for r in sizes.orderBy("part").collect():  # one row for each part
        starts[r["part"]] = total
        total += r["n"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(symbols, bits)
        for batch in batches:
            parts, docs, before, rows = (c.to_pylist() for c in batch.columns)
            begin = 0
            for i in range(len(rows)):
                end = before[i] + len(rows[i]) // 4
                if i + 1 < len(rows) and end - before[begin] < FRAME_IDS and (parts[i + 1], before[i + 1]) == (parts[i], end):
                    continue
                payload, checkpoints = book.encode(np.frombuffer(b"".join(rows[begin : i + 1]), "<u4"))
                lengths = [len(x) // 4 for x in rows[begin : i + 1]]
                frame = starts[parts[i]] + before[begin], docs[begin : i + 1], lengths, checkpoints, payload
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(frame, FRAME_TYPES.values())], [*FRAME_TYPES])
                begin = i + 1

    frames = ids.select("part", "doc_id", "before", "ids").mapInArrow(encode, FRAMES)
    frames.write.option("compression", "none").parquet(f"{folder}/frames")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a written folder: ``doc_id``, ``start`` (ids before it) and ``ids`` (little-endian 32-bit)."""
    codes = spark.read.parquet(f"{folder}/codebook").collect()  # at most one row for each id of the vocabulary
    symbols, bits = (np.array([r[c] for r in codes], np.int64) for c in ("id", "bits"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(symbols, bits)
        for batch in batches:
            for start, docs, lengths, checkpoints, payload in zip(*(c.to_pylist() for c in batch.columns)):
                ends = np.cumsum(lengths)
                ids = book.decode(payload, checkpoints, int(ends[-1])).tobytes()
                rows = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths)]
                columns = [pa.array(docs, pa.int64()), pa.array(start + ends - lengths), pa.array(rows, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return spark.read.schema(FRAMES).parquet(f"{folder}/frames").mapInArrow(decode, "doc_id long, start long, ids binary")
