"""Session helpers: building a session and locating shared job folders."""

from __future__ import annotations

import datetime as _dt
import sys
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library relies on: UTC time arithmetic and
# adaptive execution (runtime coalescing, skew-join splitting, broadcast
# conversion from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Large inputs: 256 MB scan splits, and shuffle partitions coalesced to
    # about 256 MB each (size first, not parallelism) after each exchange.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (dedup ids, live totals, slot counts) kept in RocksDB
    # off-heap with changelog checkpoints, so large state does not pressure the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "streamlens", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on (safe on a shared session)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, state tables and lineage cuts go under it, so that
    any executor (and a restarted driver) sees them.

    A local-mode session without the setting gets a new folder of its own
    (one machine, so a local folder is shared by all its tasks); a cluster
    session must name one.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not path and sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamlens-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/streamlens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def report(name: str, value) -> None:
    """Print a job-side report (counts, schemas, progress) to standard error."""
    print(f"{name}: {value}", file=sys.stderr, flush=True)
