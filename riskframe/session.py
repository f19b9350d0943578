"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "riskframe") -> SparkSession:
    """Build a session with the settings the operators assume.

    UTC session time keeps zone-less timestamps identical to their text, AQE
    re-plans joins and partition counts at run time, and the web UI stays off.
    The cleaning projection touches every text column of a wide upload, so its
    generated code is large; the JIT is allowed to compile such methods.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.extraJavaOptions", "-XX:-DontCompileHugeMethods")
        .config("spark.executor.extraJavaOptions", "-XX:-DontCompileHugeMethods")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a folder under the session's warehouse
    directory is used and registered as the checkpoint directory, so that
    ``DataFrame.checkpoint()`` and written intermediate tables share it.
    """
    root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        existing = spark.sparkContext._jsc.sc().getCheckpointDir()
        if existing.isDefined():
            return existing.get()
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_riskframe_work"
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for intermediate tables, deleted with all that it holds when the block ends or fails."""
    path = work_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def publish_dir(spark: SparkSession, staged: str, target: str) -> None:
    """Give a finished folder its final name in one step, so that readers never see half of it."""
    source, final = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in (staged, target))
    storage = final.getFileSystem(spark._jsc.hadoopConfiguration())
    if storage.exists(final):
        raise FileExistsError(f"{target} exists already")
    if not storage.rename(source, final):
        raise OSError(f"could not rename {staged} to {target}")
