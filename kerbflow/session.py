"""Spark session setup and the shared directory for intermediate job data."""

import atexit
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up its checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every Column slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Jobs also run on other sessions, in any time zone or ANSI mode."""
    builder = SparkSession.builder.appName("kerbflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local mode falls back to a temporary
    directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="kerbflow-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with configuration overrides that are isolated from other jobs."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session
