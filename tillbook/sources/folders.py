"""Publish output through staged commits, so no entry of a folder is left partially written.

A job writes to ``_staging`` under its output folder. A single rename into ``_ready`` commits the
output, and its entries are then moved into place. A run that fails before the commit has no
effect, and one that fails after it is completed by the next run. Replaced entries are archived
under ``_replaced``: this module never deletes data. Spark ignores all three folders when reading.

Each folder requires a single writer at a time and a file system with atomic directory renames.
"""

import threading
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.concurrency import run_in_parallel
from tillbook.sources.paths import list_entries, exists, resolve_hadoop_path, move

REPLACED_DIR = "_replaced"
_STAGING = "_staging"
_READY = "_ready"
_CREATED = "_CREATED"

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers one row group, so these two limits bound a write task's memory usage.
_MAX_OPEN_FILES = 64
_ROW_GROUP_BYTES = 8 << 20
# The setting is session-wide: one write must not reset it while another relies on it.
_PARTITIONED_WRITE_LOCK = threading.Lock()


def finish_publishing(spark: SparkSession, folder: str) -> None:
    """Move all committed output for ``folder`` into place. This is idempotent."""
    for run_id in list_entries(spark, f"{folder}/{_READY}"):
        ready_dir = f"{folder}/{_READY}/{run_id}"
        for name in list_entries(spark, f"{ready_dir}/new"):
            if exists(spark, f"{folder}/{name}"):
                move(spark, f"{folder}/{name}", f"{ready_dir}/old/{name}")
            move(spark, f"{ready_dir}/new/{name}", f"{folder}/{name}")
        move(spark, ready_dir, f"{folder}/{REPLACED_DIR}/{run_id}")


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path; on success, its entries replace same-named ones in ``folder``."""
    finish_publishing(spark, folder)
    run_id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex}"
    staging = f"{folder}/{_STAGING}/{run_id}"
    yield f"{staging}/new"
    move(spark, staging, f"{folder}/{_READY}/{run_id}")
    finish_publishing(spark, folder)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def read_published(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the Parquet table in ``folder``; the result is empty if nothing has been published."""
    if not any(list_entries(spark, folder)):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the tables in parallel as Parquet to ``folder/<name>``, and read them back."""
    with publishing(spark, folder) as staging:
        writes = {
            name: partial(df.write.parquet, f"{staging}/{name}")
            for name, df in tables.items()
        }
        run_in_parallel(spark, writes)
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in tables.items()
    }


def _write_partitioned(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write partitioned Parquet with concurrent file writers to avoid the default per-task sort.

    A task with more partitions than the open file limit falls back to sorting its remaining rows.
    """
    conf = rows.sparkSession.conf
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        *partition_by
    )
    with _PARTITIONED_WRITE_LOCK:
        previous_limit = conf.get(_MAX_OPEN_FILES_SETTING)
        conf.set(_MAX_OPEN_FILES_SETTING, str(int(previous_limit) or _MAX_OPEN_FILES))
        try:
            writer.parquet(path)
        finally:
            conf.set(_MAX_OPEN_FILES_SETTING, previous_limit)


def publish_partitions(rows: DataFrame, folder: str, partition_col: str) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``rows``.

    There is no shuffle: each task writes a file for every partition it has rows for.
    """
    with publishing(rows.sparkSession, folder) as staging:
        _write_partitioned(rows, staging, partition_col)


def create_table(rows: DataFrame, folder: str, name: str, *partition_by: str) -> None:
    """Create the Parquet table ``folder/name`` from ``rows`` if it does not exist.

    Existence is determined solely by the marker file that is committed with the table.
    """
    spark = rows.sparkSession
    finish_publishing(spark, folder)
    if not exists(spark, f"{folder}/{name}/{_CREATED}"):
        with publishing(spark, folder) as staging:
            _write_partitioned(rows, f"{staging}/{name}", *partition_by)
            file_system, marker = resolve_hadoop_path(
                spark, f"{staging}/{name}/{_CREATED}"
            )
            file_system.createNewFile(marker)


def read_affected_partitions(
    changes: DataFrame, folder: str, schema: StructType, partition_col: str
) -> DataFrame:
    """Read the partitions affected by ``changes``. Only the table's writer should call this."""
    spark = changes.sparkSession
    finish_publishing(spark, folder)
    partitions = [
        row[partition_col] for row in changes.select(partition_col).distinct().collect()
    ]
    return read_published(spark, folder, schema).filter(
        F.col(partition_col).isin(partitions)
    )


def publish_load(rows: DataFrame, folder: str, number: int) -> None:
    """Write rows to a Parquet table's ``load=<number>`` partition, overwriting it if it exists."""
    with publishing(rows.sparkSession, folder) as staging:
        rows.write.parquet(f"{staging}/load={number}")


def append_new(rows: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows whose ``keys`` are not yet in a Parquet table, and return the full table."""
    spark = rows.sparkSession
    finish_publishing(spark, folder)
    existing_keys = read_published(spark, folder, rows.schema).select(*keys)
    names = (name for name in list_entries(spark, folder) if name.startswith("load="))
    load_numbers = [int(name.removeprefix("load=")) for name in names]
    new_rows = (
        rows.join(existing_keys, list(keys), "left_anti") if load_numbers else rows
    )
    publish_load(
        new_rows.select(*rows.columns), folder, max(load_numbers, default=-1) + 1
    )
    return read_published(spark, folder, rows.schema)
