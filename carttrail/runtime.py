"""Session-level helpers shared by the jobs: time zone, checkpoint and output folders.

All jobs define calendar arithmetic in UTC.  Outputs that a job writes (feature
tables, model bundles, stream checkpoints) go under one *work folder*.  On a
cluster this must be shared storage, so it is taken from the session:

1. ``carttrail.work.dir`` if set;
2. otherwise ``<spark.checkpoint.dir>/carttrail``;
3. otherwise, and only when Spark runs in local mode (tests, a laptop), a fresh
   temporary folder.

On a cluster without either setting the jobs refuse to run instead of writing
to a machine-local folder that other executors cannot see.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

WORK_DIR_CONF = "carttrail.work.dir"

# Layout version of everything under the work folder (tables, bundles, stream
# checkpoints).  A change to a stream's state or a stored format bumps it, so
# a new release never resumes from an incompatible checkpoint.
LAYOUT_VERSION = "v4"

_local_fallback: dict[str, str] = {}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every date rule of the jobs is in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _local_dir(spark: SparkSession, kind: str) -> str:
    key = f"{spark.sparkContext.applicationId}:{kind}"
    if key not in _local_fallback:
        _local_fallback[key] = tempfile.mkdtemp(prefix=f"carttrail-{kind}-")
    return _local_fallback[key]


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a reliable checkpoint folder and return it.

    The folder named by ``spark.checkpoint.dir`` is used as is.  Only a local
    session without that setting gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(_local_dir(spark, "checkpoint"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so lineage cuts survive executor loss")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for the outputs of the jobs (see the module docstring)."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            base = configured.rstrip("/") + "/carttrail"
        elif _is_local(spark):
            base = _local_dir(spark, "work")
        else:
            raise RuntimeError(
                f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    return "/".join([base.rstrip("/"), LAYOUT_VERSION, *parts])


def input_key(path: str) -> str:
    """Short stable key for an input folder or URI, used to name derived outputs."""
    place = path.rstrip("/") if "://" in path else os.path.abspath(path)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def unless_missing(error: AnalysisException) -> None:
    """Raise ``error`` again unless it says that nothing is stored at a path yet."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


def fresh_name(prefix: str) -> str:
    """A unique folder name for one run."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def run_name() -> str:
    """A unique name for one run; later runs have larger names."""
    return f"r-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
