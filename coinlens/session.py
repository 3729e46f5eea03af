"""Session settings and the shared work folder every writing job uses."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    All times are UTC: the feed's offsets are normalised to UTC and zone-less outputs
    carry UTC wall time, so the session zone must be UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every table a job writes, and every streaming checkpoint, lives below it so that it
    survives the loss of any executor. When the setting is unset, a local session gets
    a fresh temporary folder; any other session must be configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if "root" not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK["root"] = tempfile.mkdtemp(prefix="coinlens-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK["root"])
    return _LOCAL_FALLBACK["root"]


def new_workspace(spark: SparkSession, job: str) -> str:
    """A folder below the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/coinlens/{job}/{uuid.uuid4().hex}"
