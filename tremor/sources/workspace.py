"""Working folders for jobs that write files and read them back.

Jobs that export files need a folder every executor can reach. The
cluster names one shared folder in ``spark.checkpoint.dir``; every job
takes a fresh subfolder of it, so runs never collide and nothing is
deleted. Only a local session (tests, a laptop) without that setting gets
a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a temporary one only for a local session without it."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tremor-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For an intermediate result that several branches of a plan read: each
    branch then scans the checkpointed files instead of recomputing the
    shuffle that produced them, and a lost executor costs a re-read, not a
    recomputation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
