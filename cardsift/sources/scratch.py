"""Shared scratch storage for intermediate results, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardsift.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsift-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique, empty scratch folder that is deleted on application exit, and return its path."""
    path = f"{shared_folder(spark)}/cardsift-{uuid.uuid4().hex}"
    files.create_temp_folder(spark, path)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(path)
    return path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block when it exits, so they don't accumulate in long-running jobs."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in created_folders:
            files.delete_temp_folder(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, computing it once and truncating its lineage.

    Uses Parquet rather than ``DataFrame.checkpoint`` because it allows column pruning and cheap
    counts, and its size on disk indicates whether the table can be broadcast.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
