"""SparkSession setup for the CLI. Library calls use the caller's session unmodified."""

import os

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Applied unless overridden by the cluster config or spark-submit.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Long-running streams would otherwise accumulate intermediate checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Over loopback TCP, a task can hang while a Python worker sends it large batches.
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    # Unix socket paths have a length limit, and a container's temp directory is often too long.
    "spark.python.unix.domain.socket.dir": "/tmp",
}


def get_session() -> SparkSession:
    """Return the active session, or create one with the default settings."""
    active_session = SparkSession.getActiveSession()
    if active_session:
        return active_session
    # SparkConf only picks up spark-submit settings once the JVM gateway is initialized.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName("starsift").getOrCreate()
