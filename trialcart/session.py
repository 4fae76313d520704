"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, ANSI semantics, adaptive query
# execution with skew-join splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Rows, and bytes as shuffled, that a task of a job over whole tables gets at a time.
TASK_ROWS = 250_000
TASK_BYTES = 8 << 20


def build_session(master: str | None = None, app_name: str = "trialcart",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _own_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session with the settings of ``spark``, which is left as it is, and ``settings``."""
    own = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def search_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` in which rows dealt by search are joined where they are.

    By default Spark shuffles both sides of a join on search and shop again, although all
    rows of a search are in one task already.
    """
    return _own_session(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})


def bounded_session(spark: SparkSession, rows: int) -> SparkSession:
    """A session with the settings of ``spark`` in which a task gets a bounded share of ``rows``, however many there are.

    The number of shuffle partitions is fixed by default, so tasks sort and group ever more
    rows as tables grow.  Small partitions are still merged, up to ``TASK_BYTES``.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _own_session(spark, {"spark.sql.shuffle.partitions": str(max(least, -(-rows // TASK_ROWS))),
                                "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES)})


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; it is read from
    the session and never invented.  Only when it is unset (a local test
    session) a fresh scratch folder is created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    configured = tempfile.mkdtemp(prefix="trialcart-ckpt-")
    spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def reliable_checkpoint(spark: SparkSession):
    """A lineage cut that writes to the shared checkpoint folder."""
    checkpoint_dir(spark)
    return lambda df: df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one written table."""
    base = checkpoint_dir(spark)
    if "://" in base:
        import uuid
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)
