"""Reproducible random sampling with an exact sample size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.missing import named
from tillbook.functions.stats import total
from tillbook.operators.skew import row_fingerprint, shuffle_partitions
from tillbook.sources.scratch import materialize

# Approximate number of rows a task checks for duplicates at a time.
_CHUNK_ROWS = 1 << 23


def sample_n(df: DataFrame, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or all rows if there are fewer.

    The sample depends on the rows and the seed, not on row order or partitioning. Each row gets
    an exponential arrival time derived from a hash, and the ``n`` earliest are selected. Duplicate
    rows share a hash, so they are counted instead: among c copies, the first arrives after a wait
    with rate c, the next after a further wait with rate c - 1, and so on (Renyi, 1953).

    Counting all duplicates would shuffle the whole table, so an eager first pass computes an upper
    bound: one occurrence per chunk, plus the duplicates found within chunks. Only rows that could
    arrive by the cutoff under that bound are counted exactly, which is about ``n`` per chunk.
    """
    columns = [named(name) for name in df.columns]
    row_hash = F.col("_content")
    copy_count = F.col("_copies")
    hashed_df = df.withColumn("_content", row_fingerprint(df))
    chunk_counts = hashed_df.select(row_hash).mapInArrow(
        _count_chunk_duplicates, "_content long, rows long"
    )
    hash_counts = materialize(
        chunk_counts.groupBy(row_hash).agg(
            F.sum("rows").alias("rows"), F.count("*").alias("chunks")
        ),
        "copies",
    )
    n_rows, n_chunks = (
        hash_counts.filter(row_hash.isNull())
        .agg(total("rows"), total("chunks"))
        .first()
    )

    # Oversample so that the probability of fewer than n arrivals by the cutoff is below 1e-30.
    expected_rows = n + 12 * math.sqrt(n) + 150
    cutoff = (
        -math.log1p(-expected_rows / n_rows) if expected_rows < n_rows else math.inf
    )

    def draw_wait_time(copy_number: Column, rate: Column) -> Column:
        random_bits = F.xxhash64(F.lit(seed), row_hash, copy_number)
        return -F.log1p(-F.shiftrightunsigned(random_bits, 11) / float(2**53)) / rate

    def is_within_cutoff(rate: Column) -> Column:
        return draw_wait_time(F.lit(1), rate) <= cutoff

    base_rate = F.lit(max(n_chunks, 1))
    # Duplicate counts sum to less than the table size, so they admit at most about expected_rows.
    extra_candidates = hash_counts.filter(
        row_hash.isNotNull()
        & ~is_within_cutoff(base_rate)
        & is_within_cutoff(base_rate + F.col("rows"))
    )
    earliest_df = (
        hashed_df.join(
            F.broadcast(
                extra_candidates.select(row_hash, F.lit(True).alias("_crowded"))
            ),
            "_content",
            "left",
        )
        .filter(is_within_cutoff(base_rate) | F.col("_crowded"))
        .groupBy(row_hash, *columns)
        .agg(F.count("*").alias("_copies"))
        .filter(is_within_cutoff(copy_count))
        .orderBy(draw_wait_time(F.lit(1), copy_count), *columns)
        .limit(n)
    )
    running_window = Window.partitionBy(*columns).orderBy("_copy")
    copy_numbers = F.sequence(F.lit(1), F.least(copy_count, F.lit(n)).cast("int"))
    return (
        earliest_df.repartition(
            min(shuffle_partitions(df.sparkSession), max(n, 1)), *columns
        )
        .withColumn("_copy", F.explode(copy_numbers))
        .withColumn(
            "_arrival",
            F.sum(draw_wait_time(F.col("_copy"), copy_count - F.col("_copy") + 1)).over(
                running_window
            ),
        )
        .filter(F.col("_arrival") <= cutoff)
        .orderBy("_arrival", *columns)
        .limit(n)
        .select(*columns)
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch[0].to_numpy())
        buffered_rows += len(batch)
        if buffered_rows >= _CHUNK_ROWS:
            yield np.concatenate(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _count_chunk_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's size under a null hash, then each duplicated hash's extra row count."""
    for chunk in _iter_chunks(batches):
        hashes, counts = np.unique(chunk, return_counts=True)
        yield pa.record_batch(
            {"_content": pa.nulls(1, pa.int64()), "rows": [len(chunk)]}
        )
        yield pa.record_batch(
            {"_content": hashes[counts > 1], "rows": counts[counts > 1] - 1}
        )
