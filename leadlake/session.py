"""Spark session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC month buckets, adaptive re-planning of
# joins and partition counts, skew splitting for the hot-manager key, and
# streaming state kept in RocksDB on local disk rather than on the heap (the
# event-id de-duplication state grows with the number of ids).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

# Rows that go to a Python worker together, in bytes.
BATCH_BYTES = 4 << 20


def build_session(
    master: str | None = None,
    app_name: str = "leadlake",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def limit_batches(spark: SparkSession) -> None:
    """Lets Python workers of this session get at most ``BATCH_BYTES`` of rows at once.

    Spark's usual limit is a number of rows, which for whole texts or sets may take hundreds of
    megabytes on both sides. Results do not depend on it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Sinks, stream checkpoints and lineage cuts are written below it, so they
    survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so its own disk is shared by all of
        # them; a cluster must name a shared folder instead.
        root = tempfile.mkdtemp(prefix="leadlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
