"""Shared pieces of the corpus operators: reading the tables and storing intermediate results."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import shared_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``labels``, ...) of a table folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Name of a folder that no run has used, in the shared folder of the session."""
    return f"{shared_dir(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The result no longer depends on the executors that computed it, and no
    later action repeats the work.
    """
    spark = table.sparkSession
    folder = new_folder(spark, purpose)
    table.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def columns(table: DataFrame) -> list[Column]:
    """The columns of a table by their names, which may hold dots and other marks."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in table.columns]


def split_words(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Texts cut at every space: the distinct words, the number of each word in turn, and where each text begins and ends.

    An empty text has one empty word.
    """
    words = pc.split_pattern(texts, " ")
    coded = words.flatten().dictionary_encode()
    return coded.dictionary, coded.indices, np.cumsum(np.append(0, pc.list_value_length(words)))
