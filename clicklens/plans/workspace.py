"""Where jobs keep the tables they write between steps.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
it is read from the session.  Only a local session without that setting gets
a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # named for the session only: register it so checkpoint() can use it
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicklens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame
    reading it back.

    Used where one intermediate result feeds several branches of a plan (for
    example a table and a bound computed from it): it is computed once, and
    the written copy also cuts the lineage, so a lost executor does not force
    the upstream stages to run again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
