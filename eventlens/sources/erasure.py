"""Stored event tables that keep out the people who asked to be erased.

Each table is partitioned by shard. The suppression list outlives the erased
rows: whatever is merged later passes it first. It holds user ids and the
cookies that belong to nobody else, and only ever grows.
"""

from __future__ import annotations

import functools
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.common import broadcast_if_small
from eventlens.schema import EVENT_COLUMNS, REDELIVERY_SCHEMA
from eventlens.session import table_exists
from eventlens.sources import landing

_USER, _COOKIE = "user:", "cookie:"
LISTED_MAX = 2_000_000  # people on a list that is sent to every task: short strings, some 200 MB


def _person() -> Column:
    """Whom a row belongs to: the signed-in user, else the cookie; NULL without either.

    A cookie on the list has been seen with erased users only, so its rows with
    a user id are found by that id, and one key per row is enough.
    """
    return F.coalesce(F.concat(F.lit(_USER), "user_id"), F.concat(F.lit(_COOKIE), "user_pseudo_id"))


class ErasableTables:
    """Event tables under one folder, with the list of whom they must not hold."""

    def __init__(self, spark: SparkSession, base: str, names: tuple[str, ...]):
        self.spark, self.base, self.names = spark, base, names

    def _path(self, name: str) -> str:
        return f"{self.base}/{name}/events"

    def _versions(self, name: str) -> str:
        return f"{self.base}/{name}/versions"

    def read(self, name: str) -> DataFrame:
        """A stored table: the event columns and ``exported_at``, which is NULL for first deliveries."""
        if not table_exists(self.spark, self._path(name)):
            return self.spark.createDataFrame([], REDELIVERY_SCHEMA)
        return self.spark.read.schema(REDELIVERY_SCHEMA).parquet(self._path(name)).select(*REDELIVERY_SCHEMA.names)

    def suppressed(self) -> DataFrame:
        """The suppression list, one ``person`` (user or cookie) a row."""
        path = f"{self.base}/suppressed"
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], "person string")
        return self.spark.read.schema("person string").parquet(path).distinct()

    def merge(self, name: str, events: DataFrame) -> None:
        """Replace each shard that is new to the table, or exported later than its content, by its rows in ``events``.

        Rows of erased people are left out before anything is written. A cookie
        that the new rows tie to erased users only is erased from all tables.
        Merging the same or an older export again changes nothing.
        """
        if "exported_at" not in events.columns:
            events = events.withColumn("exported_at", F.lit(None).cast("timestamp"))
        newer = self._newer_shards(name, events)
        if newer.isEmpty():
            return
        incoming = events.select(*REDELIVERY_SCHEMA.names).join(newer.select("shard"), "shard", "left_semi")
        listed = not self.suppressed().isEmpty()
        if listed:
            kept = self.read(name).join(newer.select("shard"), "shard", "left_anti")
            self._suppress(self.suppressed(), [incoming, kept, *(self.read(n) for n in self.names if n != name)])
        self._replace(name, self._allowed(incoming), newer.select("shard"))
        landing.log_versions(newer, self._versions(name))
        if listed:
            self._sweep()

    def erase(self, user_ids: DataFrame) -> None:
        """Erase users, and the cookies seen with no other user, from all tables, now and in later merges.

        ``user_ids`` has one column; its values compare exactly. The list is
        stored first, so a run that stops while it rewrites shards can be
        repeated. Only shards that hold erased rows are rewritten.
        """
        asked = user_ids.toDF("user_id").where("user_id IS NOT NULL").select(F.concat(F.lit(_USER), "user_id").alias("person"))
        self._suppress(self.suppressed().union(asked).distinct(), [self.read(n) for n in self.names])
        self._sweep()

    def _newer_shards(self, name: str, events: DataFrame) -> DataFrame:
        newest = events.groupBy("shard").agg(F.max("exported_at").alias("exported_at"))
        if table_exists(self.spark, self._versions(name)):
            logged = landing.current_versions(self.spark, self._versions(name))
            logged = logged.select("shard", F.col("exported_at").alias("logged_at"), F.lit(True).alias("logged"))
            is_newer = "logged IS NULL OR exported_at > logged_at OR exported_at IS NOT NULL AND logged_at IS NULL"
            newest = newest.join(logged, "shard", "left").where(is_newer).select("shard", "exported_at")
        return broadcast_if_small(newest.checkpoint())  # the log changes later

    def _suppress(self, people: DataFrame, tables: list[DataFrame]) -> None:
        """Add people to the list, and the cookies that ``tables`` show with users on it only."""
        users = people.where(F.col("person").startswith(_USER)).select("person", F.lit(True).alias("erased"))
        seen = functools.reduce(DataFrame.union, [t.select("user_pseudo_id", "user_id") for t in tables])
        seen = seen.where("user_pseudo_id IS NOT NULL AND user_id IS NOT NULL").distinct()
        seen = seen.withColumn("person", _person()).join(broadcast_if_small(users), "person", "left")
        owned = seen.groupBy("user_pseudo_id").agg(F.every(F.col("erased").isNotNull()).alias("owned")).where("owned")
        found = people.union(owned.select(F.concat(F.lit(_COOKIE), "user_pseudo_id"))).distinct()
        new = found.join(self.suppressed(), "person", "left_anti").checkpoint()
        if not new.isEmpty():
            new.write.mode("append").parquet(f"{self.base}/suppressed")

    def _allowed(self, events: DataFrame) -> DataFrame:
        listed = broadcast_if_small(self.suppressed(), LISTED_MAX)
        return events.withColumn("person", _person()).join(listed, "person", "left_anti").drop("person")

    def _sweep(self) -> None:
        """Rewrite the shards that hold rows of people on the list."""
        listed = broadcast_if_small(self.suppressed(), LISTED_MAX)
        for name in self.names:
            found = self.read(name).withColumn("person", _person()).join(listed, "person", "left_semi")
            shards = [r["shard"] for r in found.select("shard").distinct().collect()]  # names of days
            if shards:
                concerned = self.read(name).where(F.col("shard").isin(shards))
                self._replace(name, self._allowed(concerned), concerned.select("shard").distinct(), clustered=True)

    def _replace(self, name: str, rows: DataFrame, shards: DataFrame, clustered: bool = False) -> None:
        """Overwrite shards by ``rows``, which may come from the table itself; shards without rows become empty."""
        emptied = []
        if table_exists(self.spark, self._path(name)):
            folder = F.regexp_extract("_metadata.file_path", "(shard=[^/]*)/[^/]*$", 1).alias("folder")
            stored = self.spark.read.schema(REDELIVERY_SCHEMA).parquet(self._path(name)).select("shard", folder).distinct()
            gone = stored.join(shards, "shard", "left_semi").join(rows.select("shard").distinct(), "shard", "left_anti")
            emptied = [f"{self._path(name)}/{unquote(r['folder'])}" for r in gone.collect()]
        landing.write_by_shard(rows, self._path(name), clustered)
        landing.empty_folders(rows.drop("shard"), emptied)


def all_events(tables: ErasableTables) -> DataFrame:
    """Rows of all stored tables: ``table_name`` and the event columns."""
    parts = [tables.read(n).select(F.lit(n).alias("table_name"), *EVENT_COLUMNS) for n in tables.names]
    return functools.reduce(DataFrame.union, parts)
