"""Reading the event export with its declared schema.

The export is one relation of daily shards. In the lake it is Parquet,
either one file or a folder partitioned by ``shard=YYYYMMDD``; either way
``shard`` is a string column and a range filter on it prunes partitions (or
row groups, through pushed-down Parquet filters).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.config import DEFAULT_END, DEFAULT_START
from eventlens.schema import EVENT_SCHEMA, REDELIVERY_SCHEMA, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables stored as ``<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the export folder, with its declared schema when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """All shards of the event export as one DataFrame with the documented schema."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def read_event_shards(spark: SparkSession, root: str, prefix: str = "events_") -> DataFrame:
    """All daily tables ``<root>/<prefix>YYYYMMDD`` as one relation, with ``shard`` from each file's folder.

    For exports laid out as one table per day rather than one partitioned
    table. The suffix comes from the file path (``_metadata.file_path``), so
    a filter on ``shard`` is evaluated before any row is decoded.
    """
    from pyspark.sql import types as T

    data_schema = T.StructType([f for f in EVENT_SCHEMA.fields if f.name != "shard"])
    df = spark.read.schema(data_schema).parquet(f"{root.rstrip('/')}/{prefix}*")
    shard = F.regexp_extract(F.col("_metadata.file_path"), prefix + r"([0-9]{8})(?:/|$)", 1)
    return df.withColumn("shard", shard).select(*[f.name for f in EVENT_SCHEMA.fields])


def read_redeliveries(spark: SparkSession, path: str) -> DataFrame:
    """Re-exported shards: the event columns plus ``exported_at``."""
    return spark.read.schema(REDELIVERY_SCHEMA).parquet(path)


def shard_predicate(start: str | None = DEFAULT_START, end: str | None = DEFAULT_END) -> Column:
    """Inclusive ``YYYYMMDD`` range on the shard name; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("shard") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("shard") <= F.lit(end))
    return cond


def shard_range(events: DataFrame, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END) -> DataFrame:
    """Keep shards in ``[start, end]``. The filter reaches the scan as a partition or Parquet filter."""
    if start is None and end is None:
        return events
    return events.where(shard_predicate(start, end))


def write_event_shards(events: DataFrame, path: str) -> None:
    """Write events one folder per shard, replacing only the shards present in ``events``.

    Rows are clustered by shard before the write so each task writes few files.
    """
    (
        events.repartition("shard")
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("shard")
        .parquet(path)
    )
