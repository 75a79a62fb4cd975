"""Identity stitching: connected components of cookies and signed-in ids.

Rows carrying both a cookie and a user id are edges of a bipartite graph.
Components are found by iterative minimum-label propagation on DataFrames:
each user id starts labelled with itself, cookies take the smallest label of
their user ids, user ids the smallest label of their cookies, and then each
user id also takes its label's own label (pointer jumping), until no label
changes. Labels are always user ids of the same component, so the label
that survives is the component's smallest user id. With pointer jumping the
number of rounds grows with the logarithm of the component diameter, not
with the data; lineage is cut with reliable checkpoints in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import shared_dir


def identity_edges(events: DataFrame) -> DataFrame:
    """Distinct (cookie, user id) pairs seen together on a row."""
    return (
        events.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull())
        .select(F.col("user_pseudo_id").alias("cookie"), F.col("user_id").alias("uid"))
        .distinct()
    )


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component label (smallest ``uid``) of every cookie and user id of a cookie-uid edge list.

    Returns ``(cookie, label)`` and ``(uid, label)`` DataFrames as a tuple.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    edges = edges.checkpoint()
    uid_label = edges.select("uid").distinct().withColumn("label", F.col("uid"))
    for _ in range(max_rounds):
        cookie_label = edges.join(uid_label, "uid").groupBy("cookie").agg(F.min("label").alias("label"))
        new_uid_label = edges.join(cookie_label, "cookie").groupBy("uid").agg(F.min("label").alias("label"))
        jump = new_uid_label.select(F.col("uid").alias("label"), F.col("label").alias("label2"))
        new_uid_label = new_uid_label.join(jump, "label", "left").select(
            "uid", F.least("label", F.coalesce("label2", "label")).alias("label")
        ).checkpoint()  # read by the comparison and by the next round
        changed = (
            new_uid_label.alias("n")
            .join(uid_label.alias("o"), "uid")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        uid_label = new_uid_label
        if changed == 0:
            break
    else:
        raise RuntimeError(f"identity components did not converge in {max_rounds} rounds")
    cookie_label = edges.join(uid_label, "uid").groupBy("cookie").agg(F.min("label").alias("label"))
    return cookie_label, uid_label


def identity_stitching(events: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Per linked cookie: its person key (smallest user id of its component) and the component's size."""
    cookie_label, uid_label = connected_components(identity_edges(events), max_rounds)
    cookies = cookie_label.groupBy("label").agg(F.count(F.lit(1)).alias("cookies"))
    uids = uid_label.groupBy("label").agg(F.count(F.lit(1)).alias("user_ids"))
    out = cookie_label.join(cookies, "label").join(uids, "label")
    return out.select(
        F.col("cookie").alias("user_pseudo_id"), F.col("label").alias("person_key"), "cookies", "user_ids"
    )
