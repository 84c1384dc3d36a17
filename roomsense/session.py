"""Session settings and the shared work folder.

Jobs that write tables, topic logs, checkpoints or model versions put them
under the folder the cluster names in ``spark.checkpoint.dir``. Each run takes
its own sub-folder, so a job never removes or overwrites what another run made.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "roomsense",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; the session time zone is UTC so that printed times read as
    they are stored. No web UI is started.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change one setting for as long as the block runs, then put it back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session. Only a local-mode session without the setting gets
    a fresh folder of its own; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs on {master}"
            )
        root = tempfile.mkdtemp(prefix="roomsense-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialised(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once under the shared root and read again, so that
    later steps neither repeat the work nor depend on lost executors."""
    path = f"{new_run_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
