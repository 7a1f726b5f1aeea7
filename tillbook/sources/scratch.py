"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.paths import resolve_hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillbook-")
    sc.setCheckpointDir(temp_dir)
    _remove_at_exit(spark, temp_dir)
    return sc.getCheckpointDir()


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillbook/{label}-{uuid.uuid4().hex}"


def _write_and_read_back(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    """Write ``df`` to ``path``, failing if it exists, and read it back in session ``spark``."""
    df.write.parquet(path, mode="errorifexists")
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it under the checkpoint directory, and read it back.

    This truncates the lineage. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    materialized = _write_and_read_back(df, path, spark)
    _remove_at_exit(spark, path)
    return materialized


@contextmanager
def stored_batch(batch: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Yield a micro-batch materialized in session ``spark``, deleting its files after the block."""
    path = new_scratch_path(spark, "batch")
    materialized = _write_and_read_back(batch, path, spark)
    try:
        yield materialized
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitioning and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()
