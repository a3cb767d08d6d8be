"""Session settings and the shared working folder.

Jobs that materialise intermediate results (lineage cuts, published tables,
stream checkpoints) write under the folder the cluster names in
`spark.checkpoint.dir`. On a cluster that setting must point to shared
storage; only a local-mode session without it gets a fresh folder of its own.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master=None, app_name="studyhub", conf=None):
    """A SparkSession with the settings the engine is tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS = {}


def work_root(spark):
    """The shared folder for materialised intermediates (`spark.checkpoint.dir`).

    When it is unset and the session runs in local mode, a fresh folder is
    created once per application; on a cluster an unset value is an error,
    because a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="studyhub-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def fresh_dir(spark, label):
    """A new, unused folder path under the work root for one job run."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
