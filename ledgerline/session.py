"""Session settings every job relies on.

All clocks in the data are UTC instants, so the session time zone is pinned
to UTC.  Adaptive query execution is switched on so that Spark can coalesce
small shuffle partitions, split skewed join partitions (one business account
may hold a large share of all movements) and turn a join into a broadcast
join only when the runtime size of a side proves small.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows sent to a Python worker at once: texts are long, and workers hold a batch several times over.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in RUNTIME_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "ledgerline", cores: str = "*") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    The session names it in ``spark.checkpoint.dir``; the value is used as it
    stands, scheme included, so that every executor resolves it alike.  A
    session without one gets a fresh temporary folder when it runs inside a
    single process (``local[n]``, as in tests).  On a cluster that would be a
    folder only one machine sees, so a missing setting is an error there.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.match(r"local(\[|$)", context.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return context.getCheckpointDir()
