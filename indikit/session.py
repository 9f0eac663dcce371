"""Session-level helpers: shared work folders and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without it gets a
    private folder of its own (as in tests); a cluster session without it fails,
    because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="indikit-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run's files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named parquet table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def share_python_path(spark: SparkSession, root: str | None = None) -> None:
    """Let Python workers of a local session import this package (or ``root``).

    Only needed where Python runs inside tasks (Arrow-batched helpers, workbook
    decoding). On a cluster the package is installed on the executors instead, so this
    is a no-op there.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = root or os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    parts = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in parts:
        sc.environment["PYTHONPATH"] = os.pathsep.join([root, *parts])
