"""Spark session settings for the event jobs, and the shared work folder.

Jobs that keep state between runs (landed tables, report tables, progress
records, checkpoints) write under the folder named by ``spark.checkpoint.dir``,
which on a cluster is shared storage all executors can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


MB = 1024 * 1024


def scale_conf(input_bytes: int, partition_bytes: int = 256 * MB) -> dict:
    """Settings sized for an input of ``input_bytes`` (compressed Parquet) on a cluster.

    Scan splits and shuffle partitions target ``partition_bytes`` each, so a
    task's data fits in executor memory with room to spill; adaptive
    execution starts from that many shuffle partitions and coalesces small
    ones, and splits skewed join partitions that grow past five times the
    median. 100 TB give about 400,000 initial partitions.
    """
    partitions = max(1, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
    }


def build_session(master: str | None = None, app_name: str = "eventlens", conf: dict | None = None) -> SparkSession:
    """Session with adaptive execution on and UTC as the session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


MAX_OPEN_FILES = 128  # of one task; each takes one or two MB of memory


@contextmanager
def open_file_per_partition(spark: SparkSession) -> Iterator[None]:
    """Let tasks that write a partitioned table keep a file open for each partition they meet.

    Otherwise they sort all their rows by partition first, which spills wide
    rows to disk. Rows of partitions beyond MAX_OPEN_FILES are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state and checkpoints.

    This is ``spark.checkpoint.dir`` as configured on the session, or else the
    checkpoint folder already set on its SparkContext. Raises when neither is
    set, rather than falling back to a machine-local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = None
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        sc = None
    if not path and sc is not None:
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (for example on HDFS or object storage)"
        )
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path.rstrip("/") + "/rdd-checkpoints")
    return path.rstrip("/")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written to a path; any other trouble with reading it is raised."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True
