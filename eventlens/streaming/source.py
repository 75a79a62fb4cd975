"""The event export as a stream of arriving files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.schema import EVENT_SCHEMA


def read_event_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, recursive: bool = False
) -> DataFrame:
    """Stream the Parquet files of an export folder with the documented schema.

    ``path`` is a folder that receives export files, either flat or in
    ``shard=YYYYMMDD`` folders (``shard`` is then read from the folder name).
    ``recursive=True`` also picks up files in other nested folders, with
    ``shard`` taken from the files. A single local file is streamed as its
    folder filtered to that file's name.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if "://" not in path and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)
