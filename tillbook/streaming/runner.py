"""Helpers for building and starting streaming queries."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.sources.scratch import stored_batch

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 16 * 2**30


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table in ``data_dir`` as a stream, including files added later."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # A literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}}}.parquet")


def deduplicate_report_stream(reports: DataFrame) -> DataFrame:
    """Deduplicate by ``report_id`` without a watermark, keeping one ID per report in state.

    Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task, so each Arrow batch
    is deduplicated before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["report_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return reports.mapInArrow(deduplicate_batches, reports.schema).dropDuplicates(
        ["report_id"]
    )


def create_foreach_batch_writer(
    stream: DataFrame, output_mode: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that passes each materialized micro-batch and its ID to ``write_batch``.

    The batch is computed once, so ``write_batch`` can read it repeatedly. It is read back in the
    caller's session because a stateful stream's own session disables adaptive query execution and
    would write one small file per partition.
    A batch may be replayed after a restart, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored_batch(batch_df, stream.sparkSession) as materialized_df:
            write_batch(materialized_df, batch_id)

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a checkpointed query that triggers every ``interval``, such as ``"1 minute"``.

    If ``interval`` is ``None``, the query processes all available data and then stops.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
