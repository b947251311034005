"""Session helpers: building a session and finding the shared work folder.

Jobs that write tables or cut lineage put their files under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must name
shared storage; only a local session without it gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "cabflow",
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Adaptive execution sizes shuffle partitions at run time; the small minimum
    partition size keeps enough write tasks when a date-partitioned table is
    written from little data (many small per-date files), while large inputs
    are still cut to the advisory partition size and skewed keys are split.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    A local session without the setting gets a scratch folder of its own, which
    also becomes the RDD checkpoint folder; a cluster session without it fails.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="cabflow-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/cabflow-runs/{name}-{uuid.uuid4().hex[:12]}"
