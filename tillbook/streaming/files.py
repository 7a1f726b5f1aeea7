"""Ingest history CSV files as they arrive and record line counts by status in an audit ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.functions.stats import total
from tillbook.operators import records
from tillbook.preparation.deliveries import QUARANTINE, RECORDS
from tillbook.schemas import FILE_PATTERNS, HISTORY_LINES, HISTORY_SCHEMA
from tillbook.sources.folders import publish_load, read_published
from tillbook.sources.lines import read_files
from tillbook.sources.paths import literal_path
from tillbook.sources.scratch import stored_batch
from tillbook.streaming.runner import create_foreach_batch_writer, start

LEDGER_TABLE = "ledger"
MAX_BATCH_FILES = 1_000

_STATUSES = (records.SKIPPED, records.ACCEPTED, records.REJECTED)
_LEDGER_SCHEMA = (
    "file_name string, n_skipped bigint, n_accepted bigint, n_rejected bigint, "
    "sales decimal(38, 0), last_line_id bigint"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _publish_lines(parsed_lines: DataFrame, output_dir: str, batch_id: int) -> None:
    status = F.col("status")
    # Use decimal so an extreme but valid value cannot overflow the sum and permanently fail the
    # stream.
    sales = F.col("sales").cast("decimal(38, 0)")
    ledger = parsed_lines.groupBy("file_name").agg(
        *(F.count_if(status == name).alias(f"n_{name}") for name in _STATUSES),
        total(F.when(status == records.ACCEPTED, sales)).alias("sales"),
        F.max("line_id").alias("last_line_id"),
    )
    publish_load(
        records.accepted_records(parsed_lines), f"{output_dir}/{RECORDS}", batch_id
    )
    publish_load(
        records.rejected_lines(parsed_lines), f"{output_dir}/{QUARANTINE}", batch_id
    )
    publish_load(ledger, f"{output_dir}/{LEDGER_TABLE}", batch_id)


def start_line_ingest(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Parse a stream of history lines into ``records`` or ``quarantine`` and update the ledger."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _publish_lines(batch_df, output_dir, batch_id)

    parsed_lines = records.parse_lines(lines, HISTORY_SCHEMA)
    return start(
        create_foreach_batch_writer(parsed_lines, "append", write_batch),
        output_dir,
        interval,
    )


def start_file_ingest(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest history CSV files under ``landing_dir`` into the same tables as ``start_line_ingest``.

    The text streaming source provides no line numbers, so this query streams only new file paths,
    up to ``MAX_BATCH_FILES`` per micro-batch. Each micro-batch then reads its files in parallel.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [literal_path(row.file_path) for row in batch_df.collect()]
        if paths:
            next_line_id = F.coalesce(F.max("last_line_id") + 1, F.lit(0))
            first_line_id = (
                _read_ledger_entries(spark, output_dir).agg(next_line_id).first()[0]
            )
            lines = read_files(spark, paths, landing_dir, first_line_id)
            with stored_batch(
                records.parse_lines(lines, HISTORY_SCHEMA), spark
            ) as parsed_lines:
                _publish_lines(parsed_lines, output_dir, batch_id)

    path_stream = spark.readStream.load(
        landing_dir,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        pathGlobFilter=FILE_PATTERNS[HISTORY_LINES],
        recursiveFileLookup=True,
        maxFilesPerTrigger=MAX_BATCH_FILES,
    ).select("_metadata.file_path")
    return start(
        path_stream.writeStream.foreachBatch(write_batch), output_dir, interval
    )


def _read_ledger_entries(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_published(
        spark, f"{output_dir}/{LEDGER_TABLE}", StructType.fromDDL(_LEDGER_SCHEMA)
    )


def read_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return line counts by status and total accepted sales for each file.

    The sales total is null if it overflows ``bigint``.
    """
    entries_by_file = _read_ledger_entries(spark, output_dir).groupBy("file_name")
    return entries_by_file.agg(
        *(F.sum(f"n_{name}").alias(f"n_{name}") for name in _STATUSES),
        F.sum("sales").try_cast("bigint").alias("sales"),
    )
