"""Spark session settings and the shared working folder.

The defaults favour large runs: adaptive execution re-plans joins and
partition counts from runtime statistics and splits skewed join partitions,
and ANSI mode makes bad casts and overflow fail loudly instead of producing
silent NULLs.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # shuffle partitions are merged or split at run time toward this size
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # scan splits: fewer, larger tasks on very large tables
    "spark.sql.files.maxPartitionBytes": "256m",
    # the measured size bound under which a join side is broadcast; every
    # larger side is shuffled (and split when skewed)
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "salesmart",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB of the largest stage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> int:
    """A shuffle partition count that keeps each partition near
    ``partition_bytes`` for an input of ``input_bytes``."""
    return max(1, -(-input_bytes // partition_bytes))


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables live there. When the setting is unset
    and Spark runs in local mode, a fresh folder under the system temp
    directory is used and registered as the checkpoint folder; on a cluster an
    unset setting is an error, because a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="salesmart-")
    sc.setCheckpointDir(local)
    return local


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches ``pattern``, in whatever store."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        return bool(store.globStatus(path))
    except Py4JJavaError:  # some stores refuse to look below a file
        return False


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder, unique to one run of a job."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
