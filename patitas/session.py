"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Timestamps are zone-less (``timestamp_ntz``),
# AQE re-plans joins at runtime and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app: str = "patitas", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stored state: ``spark.checkpoint.dir`` of the session.

    On a cluster this must be set to a folder every executor can reach. Only in
    local mode, when nothing is set, a fresh folder is created and registered.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        # Set on the context (e.g. by tests): the folder above the context's
        # own per-application subfolder is stable across restarts.
        current = spark.sparkContext.getCheckpointDir()
        path = current.rstrip("/").rsplit("/", 1)[0] if current else None
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    path = tempfile.mkdtemp(prefix="patitas-work-")
    spark.sparkContext.setCheckpointDir(path)
    return path


#: Version of the layout of stored state. Raise it when stored tables can no
#: longer be read; any other change of the code goes on with the state it finds.
LAYOUT = 2


def job_dir(spark: SparkSession, job: str, *scope: str) -> str:
    """Folder for one job's state, separate per input folder it reads."""
    import hashlib

    tag = hashlib.sha1("|".join(scope).encode()).hexdigest()[:12] if scope else "default"
    return os.path.join(work_dir(spark), f"patitas-v{LAYOUT}", f"{job}-{tag}")
