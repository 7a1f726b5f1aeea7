"""Duplicate key detection across a corpus.

Texts produce a key every few bytes, and most keys are unique. Shuffling them as rows would cost far
more than computing them, so they are shuffled as packed binary blocks and only duplicate or marked
records are expanded into rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.stats import total
from tillbook.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    find_run_starts,
    iter_slices,
)
from tillbook.operators.skew import shuffle_partitions

# Both in bytes of input text: the amount packed per slice, and the amount per bucket.
_PACK_BATCH_SIZE = 1 << 22
_BUCKET_SIZE = 1 << 23


def find_duplicate_records(
    texts: DataFrame,
    text_column: str,
    extract_records: Callable[[pa.RecordBatch], pa.RecordBatch],
    fields_ddl: str,
) -> DataFrame:
    """Return the records from ``extract_records`` that have a duplicate ``key`` or are ``marked``.

    Each record has a hash ``key``, a ``marked`` flag and the integer fields in ``fields_ddl``.
    ``text_column`` holds the text, and the other columns identify the row. The number of records
    per row is assumed to be proportional to the text length.

    Of the records that share a key within a slice, only one goes to that key's bucket. The rest
    are known duplicates and are salted across all buckets, so a hot key does not cause skew.
    """
    schema = StructType.fromDDL(f"key long, marked boolean, {fields_ddl}")
    record_dtype = np.dtype(
        [(f.name, f.type.to_pandas_dtype()) for f in to_arrow_schema(schema)]
    )
    total_bytes = texts.agg(
        total(F.octet_length(text_column) + record_dtype.itemsize)
    ).first()[0]
    buckets = 4 * shuffle_partitions(texts.sparkSession) + total_bytes // _BUCKET_SIZE

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[text_column], _PACK_BATCH_SIZE):
                yield _pack_by_bucket(
                    extract_records(batch[row_slice]), record_dtype, buckets
                )

    def select_duplicates(blocks: pa.Table) -> pa.Table:
        records = flatten_to_bytes(blocks["parcel"].combine_chunks())[0].view(
            record_dtype
        )
        codes = _factorize_keys(records["key"])
        selected = records.compress(records["marked"] | (np.bincount(codes) > 1)[codes])
        return pa.table({name: selected[name].copy() for name in record_dtype.names})

    # A record's bucket depends on its slice, so a retried task must see its rows in the same order.
    sorted_texts = texts.sortWithinPartitions(
        *(name for name in texts.columns if name != text_column)
    )
    blocks = sorted_texts.mapInArrow(pack_batches, "bucket long, parcel binary")
    return (
        blocks.groupBy("bucket").applyInArrow(select_duplicates, schema).drop("marked")
    )


def _factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Encode keys as integer codes, numbered in order of first appearance."""
    return pa.array(keys.copy()).dictionary_encode().indices.to_numpy()


def _pack_by_bucket(
    batch: pa.RecordBatch, record_dtype: np.dtype, buckets: int
) -> pa.RecordBatch:
    records = np.empty(len(batch), record_dtype)
    for name in record_dtype.names:
        records[name] = batch[name].to_numpy(zero_copy_only=False)
    codes = _factorize_keys(records["key"])
    records["marked"] |= (np.bincount(codes) > 1)[codes]
    salts = np.arange(len(records))
    salts[find_run_starts(np.maximum.accumulate(codes))] = 0
    # The lowest bits of a rolling hash are poorly mixed.
    bucket_ids = ((records["key"] >> 16) + salts) % buckets
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    bucket_starts = find_run_starts(bucket_ids[order])
    byte_offsets = np.append(bucket_starts, len(records)) * record_dtype.itemsize
    blocks = to_binary_array(records.take(order).view(np.uint8), byte_offsets)
    return pa.record_batch(
        {"bucket": bucket_ids[order[bucket_starts]], "parcel": blocks}
    )
