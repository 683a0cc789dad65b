"""Session helpers and the storage locations jobs write under.

Jobs never invent machine-local folders on a cluster.  Everything they store
lives under the shared folder the cluster names in ``spark.checkpoint.dir``;
``build_session`` gives a local session without that setting a private
temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "lakestrata",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting protects the joins on hot accounts and copies.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    settings = dict(extra or {})
    if master.startswith("local"):
        settings.setdefault(_ROOT_KEY, tempfile.mkdtemp(prefix="lakestrata-"))
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from ``spark.checkpoint.dir``.

    It must be set when the session is built.
    """
    root = spark.conf.get(_ROOT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{_ROOT_KEY} must name a folder that all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes under the storage root."""
    root = storage_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def source_key(source_dir: str) -> str:
    """A short stable token naming a source folder, for per-source output."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable location under the storage root, the same on every run."""
    return "/".join([storage_root(spark), "lakestrata", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh location under the storage root, unique to this call."""
    return job_path(spark, *parts, uuid.uuid4().hex[:12])
