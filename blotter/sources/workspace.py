"""The shared folder where jobs write tables and checkpoints.

On a cluster this is the folder named by ``spark.checkpoint.dir``, which
every executor can reach; without it jobs that write stop with an error.
Only a local run gets a fresh temporary folder when the session names none.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_CHOSEN: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder, registered as the checkpoint directory.

    ``spark.checkpoint.dir`` when the session names one.  Otherwise (a local
    run or a test) the context's checkpoint folder if one was set, else a
    new temporary folder; the choice is remembered for the application, so
    every job of the run uses the same folder.  Core settings cannot be
    changed on a running session, so the setting itself is never written.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and not sc.getCheckpointDir() and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        path = _CHOSEN.setdefault(sc.applicationId, sc.getCheckpointDir() or tempfile.mkdtemp(prefix="blotter-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Iterative jobs call this every round, so a lost executor costs one
    round's recomputation, not the whole history.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stable folder for one job's output over one data folder; reruns replace its contents."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/blotter/{source}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder (for one run's state)."""
    return f"{shared_dir(spark)}/blotter/{name}/{uuid.uuid4().hex}"
