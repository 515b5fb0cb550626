"""Where jobs keep the files they write.

Jobs that persist data (model snapshots, versioned datasets, metric logs,
stream checkpoints) write below one shared root: the session's checkpoint
directory, which a cluster points at shared storage through
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh private folder, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark appends a per-application subfolder; keep outputs beside it.
        return current.rsplit("/", 1)[0]
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write checkpoints "
            "and outputs there")
    root = tempfile.mkdtemp(prefix="fleetcast-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, below the storage root."""
    return f"{storage_root(spark)}/fleetcast-runs/{name}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, name: str, source_dir: str) -> str:
    """The folder in which a job keeps its state for one source between runs, below the storage root."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/fleetcast-jobs/{name}-{source}"


def cut_lineage(df):
    """Materialise a frame reused by several jobs into reliable storage.

    ``checkpoint`` writes to the session's checkpoint directory, so the
    frame survives lost executors, unlike a cache.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
