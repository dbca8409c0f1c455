"""Session settings the jobs rely on, and where jobs may write.

Two settings change results and are applied by every job entry point:

* ``spark.sql.session.timeZone`` = UTC, so that timestamps print and parse
  as UTC.  Window arithmetic itself uses epoch microseconds and does not
  depend on the zone.
* ``spark.sql.json.enablePartialResults`` = true, so that one badly typed
  leaf (an age sent as text, say) nulls that leaf only and keeps its
  siblings.

Jobs that write tables, checkpoints or message folders put them under a
run folder inside the shared folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must point at shared storage; only a local session
without it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RESULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on and return the session."""
    for key, value in _RESULT_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or a folder set with
    ``setCheckpointDir``).  When neither is set and the session runs in local
    mode, a new folder is made and registered as the checkpoint folder; on a
    cluster that is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    path = tempfile.mkdtemp(prefix="cohortflow-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Used where a job reads the same intermediate result more than once (a
    per-day aggregate joined with itself, say): the result is written to the
    shared checkpoint folder, so the feed is parsed once, and a lost executor
    re-reads the checkpoint instead of recomputing the parse.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
