"""Checkpoints and temporary tables, kept on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sensorlens.sources.folders import get_file_system

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Checkpoint paths by thread ID. A plain dict, because this package is pickled with its globals for the executors.
_checkpoints_to_release: dict[int, list[str] | None] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sensorlens-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, to avoid recomputing results that are read more than once."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (
        checkpoint_paths := _checkpoints_to_release.get(threading.get_ident())
    ) is not None:
        checkpoint_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory and delete it on exit."""
    temp_dir = new_temp_path(spark, prefix)
    fs, path = get_file_system(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


@contextmanager
def scratch_table(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Materialize ``df`` as a temporary Parquet table. Unlike a checkpoint, it is compressed and deleted on exit."""
    spark = df.sparkSession
    with scratch_folder(spark, prefix) as temp_dir:
        df.write.parquet(f"{temp_dir}/rows", compression="zstd")
        yield spark.read.schema(df.schema).parquet(f"{temp_dir}/rows")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of DataFrames created in this context as soon as their action completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def releasing_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the checkpoints that the current thread created with ``materialize`` in this context."""
    thread_id = threading.get_ident()
    checkpoint_paths = []
    outer_checkpoint_paths = _checkpoints_to_release.get(thread_id)
    _checkpoints_to_release[thread_id] = checkpoint_paths
    try:
        yield
    finally:
        _checkpoints_to_release[thread_id] = outer_checkpoint_paths
        for checkpoint_path in checkpoint_paths:
            fs, path = get_file_system(spark, checkpoint_path)
            fs.delete(path, True)
