"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A table written there outlives any executor, unlike cached or locally checkpointed blocks.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import Location, ManagedFolder

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder. Only local mode falls back to a temp folder if it is unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = ManagedFolder(Location(spark, tempfile.gettempdir()), "riskloom")
        temp_folder.remove_at_exit()
        folder = str(temp_folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = ManagedFolder(get_checkpoint_folder(spark), f"riskloom-{purpose}")
    folder.remove_at_exit()
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long-running jobs."""
    scoped_folders: list[ManagedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    Writing to Parquet enables column pruning downstream and gives the planner accurate size statistics.
    """
    path = str(create_scratch_folder(rows.sparkSession, "table") / "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage like ``materialize``, but preserve partitioning and row order."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()
