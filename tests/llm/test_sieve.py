from collections import Counter

import numpy as np
import pyarrow as pa

from tests.support import assert_rows_equal, make_df
from tillbook.llm.sieve import _pack_by_bucket, find_duplicate_records


def _run_sieve(spark, rows):
    """Find duplicate records, using each number in a text as a key and marking negative ones."""

    def extract_records(batch):
        records = [
            {"key": int(word) << 16, "marked": int(word) < 0, "row": row["row"]}
            for row in batch.to_pylist()
            for word in row["text"].split()
        ]
        columns = {"key": pa.int64(), "marked": pa.bool_(), "row": pa.int32()}
        return pa.RecordBatch.from_pylist(records, pa.schema(columns))

    texts_df = make_df(spark, rows, "row int, text string").repartition(3)
    return find_duplicate_records(texts_df, "text", extract_records, "row int")


def test_returns_exactly_the_duplicate_and_marked_records(spark):
    rows = [(i, f"7 {1_000 + i} {2_000 + i * i % 401}") for i in range(300)]
    rows += [(300, ""), (301, "-5"), (302, "8 8"), (303, "9"), (303, "9")]
    records = [(int(word), i) for i, text in rows for word in text.split()]
    counts = Counter(key for key, _ in records)
    expected = [(key << 16, i) for key, i in records if counts[key] > 1 or key < 0]
    assert len(expected) < len(records) - 300
    assert_rows_equal(_run_sieve(spark, rows), expected)


def test_input_without_records_returns_no_rows(spark):
    assert_rows_equal(_run_sieve(spark, [(1, "")]), [])
    assert_rows_equal(_run_sieve(spark, []), [])


def test_hot_key_is_distributed_evenly_across_buckets():
    record_dtype = np.dtype([("key", np.int64), ("marked", bool)])
    skewed_batch = pa.record_batch(
        {"key": np.full(1_000, 7), "marked": np.zeros(1_000, bool)}
    )
    payloads = _pack_by_bucket(skewed_batch, record_dtype, buckets=10)[
        "parcel"
    ].to_pylist()
    assert [len(payload) // record_dtype.itemsize for payload in payloads] == [100] * 10
