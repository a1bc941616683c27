"""Where jobs keep their stored tables and checkpoints.

Everything a job stores goes under the shared folder the cluster names in
``spark.checkpoint.dir``, read from the session.  Only a local session
without that setting gets a fresh temporary folder, so tests run anywhere;
a cluster session without it is an error, never a machine-local folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")


def new_run_root(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run's stored tables, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/marquee/{kind}-{uuid.uuid4().hex[:12]}"


def lasting_root(spark: SparkSession, kind: str, *about: str) -> str:
    """The folder of a job that later runs continue: the same one for the same
    inputs, in any session with the same checkpoint folder."""
    session_folder = checkpoint_root(spark).rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or session_folder.rsplit("/", 1)[0]
    name = hashlib.sha256("\n".join(about).encode()).hexdigest()[:16]
    return f"{shared.rstrip('/')}/marquee/{kind}-{name}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Cut a DataFrame's lineage with a reliable checkpoint, which survives
    the loss of the executors that computed it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """The frame written once as Parquet under the shared checkpoint folder
    and read back, so later steps neither recompute it nor depend on the
    executors that made it."""
    path = new_run_root(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
