"""Session settings and the shared working folder.

Jobs that write intermediate tables or stream checkpoints put them below the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must name
shared storage; it is read from the session and never invented there.  Only a
local session without the setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stream state in RocksDB keeps large watermark-bounded state off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "kestrel",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediates.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without either gets a fresh private folder as its
    checkpoint folder; a cluster session without either is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-"))
        root = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique (not yet existing) folder below the checkpoint root for
    one job run.  Writers create it; nothing is ever written over."""
    root = checkpoint_root(spark)
    return f"{root}/kestrel/{name}-{uuid.uuid4().hex[:16]}"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one parquet table ``<root>/<name>.parquet``.

    Also makes sure the session has its checkpoint folder, which the jobs
    use to store reused intermediates.
    """
    checkpoint_root(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
