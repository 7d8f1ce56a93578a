"""Session settings sized for a warehouse load of a given volume.

The loads shuffle the payment and rental tables a few times per run (the
rental join, the fact grouping, the key ranges), so the shuffle partition
count should grow with the input instead of staying at a fixed 200.  The
settings below aim for shuffle partitions of about ``target_partition_mb``
after compression, never fewer than three per core whatever the cluster's
size, and leave the rest to adaptive execution: coalescing small partitions, splitting skewed join keys
(popular discs, the house customer) and choosing broadcast joins by measured
size.  Streaming state that must remember every distinct row lives in RocksDB
rather than on the JVM heap.
"""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def warehouse_conf(input_bytes: int, total_cores: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Spark settings for loading ``input_bytes`` of raw tables on ``total_cores`` cores."""
    target = target_partition_mb * 1024 * 1024
    partitions = max(3 * total_cores, math.ceil(input_bytes / target))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(min(target, 512 * 1024 * 1024)),
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    }


def configure(spark: SparkSession, input_bytes: int, total_cores: int | None = None) -> SparkSession:
    """Apply ``warehouse_conf`` to a running session (runtime SQL settings only)."""
    cores = total_cores or spark.sparkContext.defaultParallelism
    for key, value in warehouse_conf(input_bytes, cores).items():
        spark.conf.set(key, value)
    return spark


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams keep large state in RocksDB, unless the session sets it otherwise.

    A stream has a store for each shuffle partition, four for a join; they take
    disk space as they need it instead of some 20 MB each in advance.  A batch
    saves only what it changed, and rows are not looked up just to count them.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a fresh one.

    Call it before ``DataFrame.checkpoint`` or before writing intermediate
    tables: it makes sure that the session has a folder to write to.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="starwright-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
