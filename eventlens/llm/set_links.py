"""Links between sets that share a bucket, confirmed on the whole sets inside the task of the bucket.

A bucket of many alike sets has a link between any two of them. What matters is
which sets links reach, so a task keeps track of the groups that its links have
joined so far, and looks for a link only between different ones. It returns one
link for each two groups that it joined: fewer than the bucket has members.

Large buckets are dealt in blocks, and each two blocks meet in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.llm.components import components
from eventlens.llm.word_shingles import shingle_sets
from eventlens.operators.common import broadcast_if_small

BLOCK_SETS = 2048
BLOCK_SHINGLES = 2 << 20  # shingles of a block, on average
LISTED_MEMBERS = 512  # of larger buckets, all members are compared, also if they have met before
CHECKED = 32  # sets that are compared with another one at once

#: Makes, for a block of sets, a function that takes one of them and candidates, and returns the likely ones, best first.
Filter = Callable[[pd.DataFrame, list[np.ndarray]], Callable[[int, np.ndarray], np.ndarray]]


def common_sizes(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many elements of a sorted set each of the others has; none is empty."""
    held = np.concatenate(others)
    place = np.searchsorted(one, held)
    place[place == len(one)] = 0
    sizes = np.fromiter(map(len, others), np.int64, len(others))
    return np.add.reduceat(one[place] == held, np.cumsum(sizes) - sizes, dtype=np.int64)


def joining_links(block: pd.DataFrame, percent: int, likely: Filter) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids whose sets share ``percent`` per cent of their elements, and which join groups of the block."""
    sets = [np.frombuffer(s, np.uint64) for s in block["set"]]
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    group = pd.factorize(block["label"])[0]
    ids, side = block["id"].to_numpy(), block["side"].to_numpy()
    low, high = block["low"].iat[0], block["high"].iat[0]
    right = np.flatnonzero(side == high)
    filtered, found = likely(block, sets), []
    for i in np.flatnonzero(side == low):
        others = right[group[right] != group[i]]
        if low == high:
            others = others[others > i]
        others = others[100 * np.minimum(size[i], size[others]) >= percent * np.maximum(size[i], size[others])]
        others = filtered(i, others) if len(others) else others
        while len(others):
            now, others = others[:CHECKED], others[CHECKED:]
            common = common_sizes(sets[i], [sets[j] for j in now])
            for j in now[100 * common >= percent * (size[i] + size[now] - common)]:
                if group[i] != group[j]:
                    group[group == group[j]] = group[i]
                    found.append((i, j))
            others = others[group[others] != group[i]]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return ids[pairs[:, 0]], ids[pairs[:, 1]]


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[list[pd.DataFrame]]:
    """Groups of two rows or more from batches that are sorted by the keys, some at a time."""
    rest = None
    for batch in batches:
        rows = batch.to_pandas()
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        change = np.flatnonzero((rows[keys] != rows[keys].shift()).any(axis=1))
        rest = rows.iloc[change[-1] :]
        if whole := [rows.iloc[i:j] for i, j in zip(change, change[1:]) if j - i > 1]:
            yield whole
    if rest is not None and len(rest) > 1:
        yield [rest]


def links(members: DataFrame, labels: DataFrame, payload: DataFrame, percent: int, likely: Filter) -> DataFrame:
    """Links ``a``, ``b`` that join all alike sets which share a bucket but not a label.

    ``members`` has the ``id`` of the sets in each bucket ``key``, ``labels``
    the ``label`` and ``n_shingles`` of each id. ``payload`` has the ``set`` of
    each (sorted 64-bit integers, not empty) and what ``likely`` needs.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _groups(batches, ["key", "low", "high"]):
            found = [joining_links(block, percent, likely) for block in blocks]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b"])

    labelled = members.join(labels, "id")
    size = [F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("size")]
    buckets = labelled.groupBy("key").agg(*size, F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_SETS), F.ceil(F.col("size") / BLOCK_SHINGLES)).cast("int")

    dealt = labelled.drop("n_shingles").join(buckets.select("key", blocks.alias("blocks")), "key")
    dealt = dealt.withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("blocks", "other")
    grouped = dealt.join(payload, "id").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "id")
    return grouped.mapInArrow(compare, "a long, b long")


def meeting(labelled: DataFrame, least: Column | int) -> DataFrame:
    """``id`` and ``key`` of the sets that meet other labels, out of all sets in buckets.

    Alike sets meet in at least ``least`` buckets. They still meet in one when
    each leaves all but one of so many: those of its largest keys.
    """
    mixed = labelled.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
    met = labelled.join(mixed.select("key"), "key").select("id", "key", "n_shingles")
    of_set = Window.partitionBy("id")
    ranked = met.withColumns({"met": F.count(F.lit(1)).over(of_set), "rank": F.row_number().over(of_set.orderBy("key"))})
    return stored(ranked.where(F.col("rank") <= F.col("met") - least + 1).select("id", "key"), "shared-buckets")


def first_meetings(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of only those buckets in which two sets of different labels meet first.

    Alike sets meet in many buckets, but have to be compared only once.
    """
    labelled = members.join(labels, "id")
    # of buckets with the same members, one is enough
    same = [F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("sum"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("xor")]
    buckets = labelled.groupBy("key").agg(F.count(F.lit(1)).alias("members"), *same, F.min("label").alias("x"), F.max("label").alias("y"))
    buckets = buckets.where("x < y").groupBy("members", "sum", "xor").agg(F.min("key").alias("key"))
    met = stored(labelled.join(buckets.select("key", "members"), "key").select("id", "key", "label", "members"), "shared-buckets")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _groups(batches, ["key"]):
            chosen = [group[["id", "key"]][_meets_first(group)] for group in groups]
            yield pa.RecordBatch.from_pandas(pd.concat(chosen), preserve_index=False)

    keys = met.groupBy("id").agg(F.collect_set("key").alias("keys"))  # as many as the set has first elements, at most
    small = met.where(F.col("members") <= LISTED_MEMBERS).join(keys, "id")
    small = small.select("id", "key", "label", F.filter("keys", lambda k: k < F.col("key")).alias("earlier"))
    chosen = small.repartition("key").sortWithinPartitions("key").mapInArrow(choose, "id long, key long")
    return stored(chosen.union(met.where(F.col("members") > LISTED_MEMBERS).select("id", "key")), "first-meetings")


def _meets_first(bucket: pd.DataFrame) -> np.ndarray:
    """Which sets of a bucket meet one of another label that they met in no earlier bucket."""
    label = bucket["label"].to_numpy()
    new = label[:, None] != label
    earlier = list(bucket["earlier"])
    key = np.concatenate(earlier)
    holder = np.repeat(np.arange(len(earlier)), [len(e) for e in earlier])[np.argsort(key, kind="stable")]
    for together in np.split(holder, np.flatnonzero(np.diff(np.sort(key))) + 1):
        if len(together) > 1:
            new[np.ix_(together, together)] = False
    return new.any(axis=1)


def linked(members: DataFrame, nodes: DataFrame, payload: DataFrame, percent: int, likely: Filter, least: Column | int) -> DataFrame:
    """``id`` and ``label`` of the sets that have links: the smallest id that links of ``percent`` per cent reach.

    At first, each set is in one of its buckets only: that joins most groups of
    copies, whatever their size, and moves each set once. Then all buckets
    follow that still hold different groups. ``nodes`` has the ``n_shingles``
    of each id; for ``least``, see :func:`document_groups`.
    """
    found, groups = None, nodes.withColumn("label", F.col("id"))
    for every_bucket in (False, True):
        if every_bucket:
            part = first_meetings(meeting(members.join(groups, "id"), least), groups)
        else:
            part = members.groupBy("id").agg(F.min("key").alias("key"))
        new = links(part, groups, payload, percent, likely)
        found = stored(found.union(new) if found else new, "links")
        labels = components(found)
        groups = nodes.join(labels, "id", "left").select("id", "n_shingles", F.coalesce("label", "id").alias("label"))
    return labels


def document_groups(
    documents: DataFrame, signed: DataFrame, percent: int, likely: Filter, least: Column | int = 1
) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` of each document, given its buckets.

    ``signed`` has ``doc_id``, ``text_hash``, ``n_shingles``, ``node`` (digest of
    the set; null if it is empty), ``keys`` (its buckets) and what ``likely``
    needs. Alike sets meet in at least ``least`` buckets, which may depend on
    ``n_shingles``. Equal sets are one node. ``component_id`` is the smallest
    ``doc_id`` that links reach, and a document's own if its set is empty.
    """
    unique = signed.where("node is not null").dropDuplicates(["node"])
    nodes = stored(unique.withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    sizes = nodes.select("id", "n_shingles")
    members = meeting(nodes.select("id", "n_shingles", F.col("id").alias("label"), F.explode("keys").alias("key")), least)

    # the sets of the nodes that share a bucket, from the text of one document each
    holders = nodes.drop("node", "keys", "n_shingles").join(members.select("id").distinct(), "id")
    sources = stored(holders.select("id", "doc_id", "text_hash"), "candidate-ids")
    texts = documents.select(F.col("doc_id").alias("text_of"), "text", F.xxhash64("text").alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("text_of")) & (F.col("text_hash") == F.col("hash"))
    held = texts.join(broadcast_if_small(sources), same).select("id", "text")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["id", "set"])

    sets = held.mapInArrow(with_sets, "id long, set binary").dropDuplicates(["id"])
    payload = stored(sets.join(holders.drop("doc_id", "text_hash"), "id"), "candidate-sets")
    labels = linked(members, sizes, payload, percent, likely, least)

    # the smallest doc_id of each group, and from there of each set
    smallest = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    grouped = nodes.select("node", "id").join(labels, "id").join(smallest, "node")
    of_group = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    of_node = grouped.join(of_group, "label").select("node", "component_id")
    of_node = smallest.join(of_node, "node", "left").select("node", F.coalesce("component_id", "first").alias("component_id"))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.join(of_node, "node", "left").select("doc_id", "text_hash", "n_shingles", component.alias("component_id"))
