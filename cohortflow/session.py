"""Session settings the engine relies on, and results kept between steps.

The library never creates its own session in production: a cluster hands one
in. ``configure`` only fills in settings that are unset, so cluster-wide
choices (shuffle partitions, checkpoint folder, warehouse) always win.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the results depend on, applied when the session leaves them unset.
_DEFAULTS = {
    # Dates and timestamps are read and printed in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesces small shuffles, splits skewed partitions
    # and turns a join into a broadcast once a side has measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Division by zero and overflow fail loudly instead of turning into NULL.
    "spark.sql.ansi.enabled": "true",
}

# Folders named since each ``scratch`` that is still open.
_SCOPES: list[list[str]] = []


def configure(spark: SparkSession) -> SparkSession:
    """Apply the engine's defaults where the session has no value of its own."""
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting with another value for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, from ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it then gets a
    temporary folder. On a cluster a missing setting is an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="cohortflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder in the shared one that no other run uses."""
    folder = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if _SCOPES:
        _SCOPES[-1].append(folder)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and kept as Parquet in the shared folder.

    Used where a result feeds several later steps: the work behind it runs
    once, a lost executor never sends those steps back to the feeds, they
    read only the columns they need, and the planner knows the true size.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Removes, on leaving, every folder that ``new_folder`` named meanwhile."""
    _SCOPES.append([])
    try:
        yield
    finally:
        for folder in _SCOPES.pop():
            remove_folder(spark, folder)


class Kept:
    """``stored`` for the length of a run: on leaving, the folders it made are removed."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        folder = new_folder(self._spark, name)
        self._folders.append(folder)
        df.write.parquet(folder)
        return self._spark.read.schema(df.schema).parquet(folder)

    def __enter__(self) -> Kept:
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._folders:
            remove_folder(self._spark, folder)
