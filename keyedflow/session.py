"""Session construction and the shared scratch folder for checkpoints and sink output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the library relies on: UTC session time (timestamps are
# compared and printed in UTC), AQE for runtime coalescing and skew splitting, and
# the RocksDB state store so streaming state can exceed memory.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit each micro-batch's state changes as a change log instead of uploading a
    # full snapshot every time; snapshots are then taken in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "keyedflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``checkpoint_dir`` should name a folder every executor can reach; it becomes
    ``spark.checkpoint.dir`` and the root of streaming checkpoints and sink output.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that need durable intermediate output (streaming checkpoints, topic
    folders, lineage cuts) write below it. When the setting is missing, a
    local-mode session gets a fresh folder of its own (all of its executors
    share the machine); any other session raises, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the scratch root for one run of one job."""
    path = os.path.join(scratch_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
