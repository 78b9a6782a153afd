"""Session helpers: a local session for tools and tests, and the shared work folder.

On a cluster the session comes from the platform.  Jobs that must cut lineage
or keep streaming state write below the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by every executor, so a lost
executor never takes written state with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A ``local[cores]`` session tuned for small data: few shuffle partitions,
    adaptive execution on, UTC clock, no web UI."""
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("targetlake")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  If it is unset, a local-mode session
    (tests, a laptop) gets a fresh folder under the system temp directory; a
    cluster session must name a shared folder, so that case is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="targetlake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
        # Without the setting, later calls find the folder Spark made below this one.
        root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared root for one run."""
    return os.path.join(shared_root(spark), "targetlake", f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def with_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Run a block with a setting of the session; the earlier value comes back afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
