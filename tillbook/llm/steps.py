"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.paths import resolve_hadoop_path
from tillbook.sources.scratch import materialize, new_scratch_path

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends rather than at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_until_exit(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a table that is retained until the application exits."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, label)


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to a table scoped to the ``with`` block.

    Tables are written to a new scratch directory, and only that directory is deleted on exit. Use
    ``materialize_until_exit`` for results that must outlive the block.
    """
    scratch_dir = new_scratch_path(spark, label)
    table_paths = []

    def materialize_table(df: DataFrame) -> DataFrame:
        table_paths.append(f"{scratch_dir}/{len(table_paths)}")
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(table_paths[-1], mode="errorifexists")
        return spark.read.schema(df.schema).parquet(table_paths[-1])

    try:
        yield materialize_table
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)
