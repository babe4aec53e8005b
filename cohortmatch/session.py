"""Session settings and the shared work folder.

Jobs that cut lineage or stage a table write under the folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage; a job never falls back to a machine-local folder there.  Only a
local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "cohortmatch") -> SparkSession:
    """A local-mode session with the settings the jobs assume (for tests and trials)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  When neither is set, a local-mode session gets a fresh temporary
    folder; any other master raises, because executors need shared storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortmatch-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one use."""
    return f"{checkpoint_root(spark)}/cohortmatch/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that runs inside as soon as it has ended.

    Otherwise they stay until the driver happens to collect its garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` under the session's checkpoint folder and read them back.

    This cuts lineage, survives lost executors, and lets the planner see the
    table's true size when it chooses how to join.
    """
    folder = work_folder(rows.sparkSession, purpose)
    with shuffles_removed(rows.sparkSession):
        rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
