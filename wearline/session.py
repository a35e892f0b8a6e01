"""Session-level helpers: where jobs may write."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stage tables.

    Taken from ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``). A session that runs in one process and
    has neither gets a new temporary folder. On a cluster it must be set, since
    executors on other hosts could not see such a folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wearline-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can reach"
    )


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``out_dir`` if given, else a new
    folder under the shared checkpoint location."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/wearline/{job}/{uuid.uuid4().hex[:12]}"


def checkpoint_cut(df: DataFrame) -> DataFrame:
    """Cut lineage through a reliable checkpoint in the shared folder, so a
    lost executor recomputes from the checkpoint instead of the sources."""
    shared_dir(df.sparkSession)  # fail early with a clear message
    return df.checkpoint(eager=True)
