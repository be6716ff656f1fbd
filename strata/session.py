"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every strata session wants; the caller's own settings win.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


# Extra settings for large clusters.  Shuffles start with many partitions and
# adaptive execution coalesces them towards the advisory size, so one setting
# serves small and very large inputs; scans split files into 256 MB ranges;
# streaming state lives in RocksDB on local disk, not in executor memory.
CLUSTER_DEFAULTS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app: str = "strata",
    master: str | None = None,
    conf: dict[str, str] | None = None,
    cluster: bool = False,
) -> SparkSession:
    """A session with adaptive execution, UTC and ANSI arithmetic.

    ``master`` is only for local runs; on a cluster leave it to the launcher
    and pass ``cluster=True`` to add :data:`CLUSTER_DEFAULTS`.  The caller's
    ``conf`` wins over both sets of defaults.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {**SESSION_DEFAULTS, **(CLUSTER_DEFAULTS if cluster else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at storage every executor can reach.  Only a local-mode
    session without one gets a private temporary folder; elsewhere a missing
    setting is an error rather than a silent machine-local path.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under :func:`shared_root` for one run's tables.

    Folders are never reused, so a lazily returned DataFrame over a run's
    stored tables stays valid after later runs.
    """
    return f"{shared_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"
