"""Spark session settings and the shared folder where jobs keep their state.

Jobs that write (indexes, keyed tables, stream checkpoints, exports) keep
their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared by all executors (HDFS, S3, a mounted volume);
the library never falls back to a machine-local folder on its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job on a large cluster should run with: adaptive execution
# (coalescing small shuffle partitions, splitting skewed join partitions),
# UTC session time, Arrow transfer for the few Python helpers (in batches of
# bounded size, as a row may hold a whole file), and the RocksDB state store,
# which keeps the large state of the word index and of replay detection on
# local disk instead of the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "docweave", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The session setting wins; a checkpoint folder set on the SparkContext
    is accepted as well.  A session in local mode without either runs on
    one machine, whose disk every executor shares, so it gets a fresh
    folder of its own.  On a cluster the job cannot keep state safely
    without a shared folder, so it stops with an error instead of guessing
    a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docweave-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_root(spark)}/docweave/{name}-{uuid.uuid4().hex[:12]}"
