"""Session settings the jobs rely on.

Jobs that cut lineage or keep streaming state need a folder every executor
can reach.  The cluster names it in ``spark.checkpoint.dir``; jobs read it
from the session.  Only a local-mode session without that setting gets a
fresh private folder, so that examples and tests run out of the box.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a job session should carry; the jobs work without them but the
# plans are the intended ones with them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises ``ValueError`` on a cluster session without ``spark.checkpoint.dir``;
    a local session without it gets a new private folder, recorded in the
    session so that later calls agree.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="tickertape-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, name: str, data_dir: str = "") -> str:
    """A folder for one job's outputs under the shared folder.

    Stable per job name and input folder, so a rerun over the same inputs finds
    its earlier output and a run over other inputs never does.
    """
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{name}/{tag}"
