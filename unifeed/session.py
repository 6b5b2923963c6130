"""Where jobs keep the tables they write.

Targets, staging areas and stream checkpoints live under the shared folder the cluster names
in ``spark.checkpoint.dir``, so every executor sees them and a lost executor loses nothing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    A local-mode session (one machine) that names none gets a fresh scratch folder; on a
    cluster an unset folder is an error, since a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # a Spark Connect session: only the configured folder can be used
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="unifeed-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this run, under the shared checkpoint folder."""
    return f"{shared_root(spark)}/unifeed/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
