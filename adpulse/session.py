"""Spark session settings and the shared working folder for jobs that write.

Jobs that write tables, snapshots or streaming progress keep them under the
folder named by ``spark.checkpoint.dir``: on a cluster that is shared storage
that every executor and a restarted driver can see. Only a local session
without that setting gets a fresh folder of its own under the system temp
directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that keep the plans scale-friendly: adaptive execution coalesces
# small shuffles and splits skewed join partitions at run time, and ANSI mode
# turns silent overflow into an error.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Size coalesced partitions by the advisory size instead of keeping as
    # many tasks as possible, which on a shared cluster only adds overhead.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "adpulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the engine's settings.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not given.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder for written tables and progress, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder under the system
    temp directory, which is then set as the session's checkpoint folder. A
    cluster session without it is an error, since a machine-local folder
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="adpulse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(*parts: str) -> str:
    """Join path parts with ``/``, for local paths and Hadoop URIs alike."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
