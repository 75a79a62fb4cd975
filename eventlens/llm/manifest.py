"""Manifest of a dataset: one hash over all documents, and a proof for each that it belongs to it.

Documents are the leaves of one hash tree for each source, and the roots of these
are the leaves of a tree over the sources. Every parent hashes up to ``arity``
children, one after the other, and keeps a copy of the hash state before each of
them. To see what root follows from a changed document, the state before it is
taken up again with the new digest and the siblings to its right; what stands to
its left is never hashed again.

Trees are built in blocks of some levels. A task has one block of one tree, so a
source of any size spreads over the cluster. Upwards, a block leaves its top
digest. Downwards, it gets what is above it: the siblings on the path to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.operators.common import broadcast_if_small

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 16
LEVELS = 3  # of a block, which has up to ARITY**LEVELS leaves
NODES = "tree long, place long, n long, digest string"
PATHS = "tree long, place long, digest string, left array<string>, right array<string>"


def leaf(fields: Iterable[Column]) -> Column:
    """SHA-256 of some fields, each as its number of bytes and its value; null fields differ from empty ones."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class StateTree:
    """Hash tree whose parents keep their hash state before each child slot."""

    def __init__(self, digests: list[str], levels: int, arity: int):
        self.arity, self.levels, self.states = arity, [digests], []
        for _ in range(levels):
            below, above, states = self.levels[-1], [], []
            for i in range(0, len(below), arity):
                parent = hashlib.sha256()
                for child in below[i : i + arity]:
                    states.append(parent.copy())
                    parent.update(child.encode())
                above.append(parent.hexdigest())
            self.levels.append(above)
            self.states.append(states)

    def siblings(self, i: int) -> tuple[list[str], list[str]]:
        """Digests to the left and right of a leaf's path, a string for each level."""
        left, right = [], []
        for nodes in self.levels[:-1]:
            first = i - i % self.arity
            left.append("".join(nodes[first:i]))
            right.append("".join(nodes[i + 1 : first + self.arity]))
            i //= self.arity
        return left, right

    def fold(self, i: int, digest: str, right: list[str]) -> str:
        """The top that follows from another digest of leaf ``i``."""
        for states, after in zip(self.states, right):
            digest = resumed(states[i], digest, after)
            i //= self.arity
        return digest


def resumed(state: hashlib._Hash, digest: str, right: str) -> str:
    """Digest of a parent from its state before a child, the child's digest and those to its right."""
    parent = state.copy()
    parent.update((digest + right).encode())
    return parent.hexdigest()


def _height(n: int, arity: int) -> int:
    """Levels above ``n`` nodes until one is left."""
    height = 0
    while n > 1:
        n, height = -(-n // arity), height + 1
    return height


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Store rows in order, and add the ``place`` of each among all, from 0."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("place", 33)  # the upper bits of the id are the partition, the lower ones count its rows
    sizes = {r["part"]: r["n"] for r in ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = sorted(sizes)  # one entry for each partition
    before = np.cumsum([0] + [sizes[p] for p in parts])[:-1].tolist()
    offsets = rows.sparkSession.createDataFrame(list(zip(parts, before)), "part long, before long")
    moved = ordered.join(broadcast_if_small(offsets, known_rows=len(parts)), part == F.col("part"))
    return moved.withColumn("place", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("part", "before")


class _Blocks:
    """Trees in blocks of ``levels`` levels: ``nodes`` has the ``tree``, ``place`` and ``digest`` of each leaf, and ``n`` of its tree."""

    def __init__(self, arity: int, levels: int):
        self.arity, self.levels, self.span = arity, levels, arity**levels

    def _grouped(self, nodes: DataFrame):
        return nodes.groupBy("tree", F.floor(F.col("place") / self.span).alias("block"))

    def _tree(self, nodes: pd.DataFrame, digests: str = "digest") -> StateTree:
        height = min(self.levels, _height(int(nodes["n"].iat[0]), self.arity))
        return StateTree(nodes[digests].tolist(), height, self.arity)

    def upwards(self, leaves: DataFrame, largest: int) -> list[DataFrame]:
        """The nodes below each layer of blocks, and last the top of each tree, of which the largest has so many leaves."""

        def top(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
            tree = self._tree(nodes.sort_values("place"))
            n = -(-int(nodes["n"].iat[0]) // self.span)
            return pd.DataFrame([(key[0], key[1], n, tree.levels[-1][0])], columns=["tree", "place", "n", "digest"])

        layers = [leaves]
        while len(layers) == 1 or largest > 1:
            layers.append(stored(self._grouped(layers[-1].select("tree", "place", "n", "digest")).applyInPandas(top, NODES), "tree-nodes"))
            largest = -(-largest // self.span)
        return layers

    def downwards(self, layers: list[DataFrame], paths: DataFrame) -> DataFrame:
        """Siblings on the path from each node of the lowest of these layers to the root, given those of the tops."""

        def extend(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
            nodes = nodes.sort_values("place")
            tree = self._tree(nodes)
            sides = [tree.siblings(i) for i in range(len(nodes))]
            left, right = ([s[k] + list(above[c].iat[0]) for s in sides] for k, c in ((0, "left"), (1, "right")))
            return nodes[["tree", "place", "digest"]].assign(left=left, right=right)

        for nodes in reversed(layers):
            paths = self._grouped(nodes).cogroup(paths.groupBy("tree", "place")).applyInPandas(extend, PATHS)
        return paths


def audit(documents: DataFrame, found: Column, arity: int = ARITY, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``documents``, and check another state of each document against it.

    ``found`` is the :func:`leaf` of each document as it was found later. The
    result has ``doc_id``, its ``leaf``, the ``subroot`` of its source, the
    ``root``, a digest of the siblings that prove it (``proof_sha256``), the
    ``folded_root`` that follows from what was found, and whether that is the
    root (``verified``).

    Leaves stand in the order of ``doc_id``, sources in that of their bytes;
    nulls come first, and repeated ids are ordered by their leaves. Every row is
    a leaf, repeated ones too. Columns other than ``FIELDS`` are ignored. No
    documents give no rows.
    """
    spark = documents.sparkSession
    leaves = documents.select("doc_id", "source", leaf(F.col(f) for f in FIELDS).alias("leaf"), found.alias("found"))
    by_source = F.col("source").asc_nulls_first()
    placed = _placed(stored(leaves, "leaves"), [by_source, F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("found")])

    # a tree is named by the place of its first leaf
    sources = placed.groupBy("source").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("n"))
    sources = _placed(stored(sources, "sources"), [F.col("tree")]).withColumnRenamed("place", "rank").withColumnRenamed("source", "of")
    n_sources, largest = sources.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    joined = placed.join(sources, F.col("source").eqNullSafe(F.col("of")))
    nodes = joined.select("tree", (F.col("place") - F.col("tree")).alias("place"), "n", F.col("leaf").alias("digest"), "doc_id", "found")

    blocks = _Blocks(arity, levels)
    layers = blocks.upwards(nodes, largest)
    subroots = layers[-1].select("tree", "digest").join(sources.select("tree", "rank"), "tree")
    over_sources = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("rank").alias("place"), F.lit(n_sources).alias("n"), "digest")
    top_layers = blocks.upwards(over_sources, n_sources)
    top = top_layers[-1].select("tree", "place", "digest", *(F.array().cast("array<string>").alias(c) for c in ("left", "right")))

    of_sources = blocks.downwards(top_layers[:-1], top).withColumnRenamed("place", "rank").drop("tree", "digest")
    tops = subroots.join(of_sources, "rank").withColumn("place", F.lit(0).cast("long"))
    paths = blocks.downwards(layers[1:-1], tops.select("tree", "place", "digest", "left", "right"))
    subroot = subroots.select("tree", F.col("digest").alias("subroot"))
    paths = paths.join(subroot, "tree").select("tree", "place", "subroot", "left", "right")

    def prove(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        tree = blocks._tree(nodes)
        left, right = (list(above[c].iat[0]) for c in ("left", "right"))
        states = [hashlib.sha256(x.encode()) for x in left]
        shared = "".join(a + b for a, b in zip(left, right)).encode()
        proofs, roots = [], []
        for i, digest in enumerate(nodes["found"]):
            before, after = tree.siblings(i)
            proof = hashlib.sha256("".join(a + b for a, b in zip(before, after)).encode())
            proof.update(shared)
            proofs.append(proof.hexdigest())
            digest = tree.fold(i, digest, after)
            for state, siblings in zip(states, right):
                digest = resumed(state, digest, siblings)
            roots.append(digest)
        columns = {"leaf": nodes["digest"], "subroot": above["subroot"].iat[0], "proof_sha256": proofs, "folded_root": roots}
        return nodes[["doc_id"]].assign(**columns)

    schema = f"doc_id {leaves.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, proof_sha256 string, folded_root string"
    proved = blocks._grouped(nodes).cogroup(paths.groupBy("tree", "place")).applyInPandas(prove, schema)
    last = top_layers[-1].first()
    root = F.lit(last and last["digest"]).cast("string")
    return proved.select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
