"""Session helpers: building a session and finding shared scratch space.

Intermediate tables and reliable checkpoints go under the folder that the
cluster names in ``spark.checkpoint.dir``. Only when the session names none
(a local test run) is a private temporary folder created and registered.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

OPEN_DATE = "2099-12-31"

_LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "16g",
}


# Shuffles start in many pieces, which adaptive execution joins up to the size given, so tasks stay small
# however large the tables are. Files are read in pieces of fixed size too, as what a task groups before a
# shuffle stays in its memory. A table is broadcast, through the driver, only if it is really small.
_BOUNDED_CONF = {
    "spark.sql.files.maxPartitionBytes": "4MB",
    "spark.sql.files.openCostInBytes": "256KB",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "500",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.autoBroadcastJoinThreshold": "1MB",
}


@contextlib.contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Jobs run within this keep the memory of a task and the data sent to the driver small."""
    before = {name: spark.conf.get(name, None) for name in _BOUNDED_CONF}
    try:
        for name, value in _BOUNDED_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def local_session(cores: int = 8, app_name: str = "dimkit") -> SparkSession:
    """A local session configured like the cluster profile, for tests and trials."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in _LOCAL_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering the configured one.

    ``spark.checkpoint.dir`` wins. Without it a local session gets a fresh
    temporary folder; any other session fails, as its executors share no disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="dimkit-ck-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/dimkit-{purpose}-{uuid.uuid4().hex[:12]}"
