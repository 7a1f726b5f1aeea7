"""Tests for change log reads, compaction and crash recovery."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, make_df, stop_at_move
from tillbook.sources.change_log import ChangeLog

COLUMNS = "key int, value int"


def _make_change_log(spark, log_dir):
    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    return ChangeLog(spark, str(log_dir), StructType.fromDDL(COLUMNS), get_max_per_key)


def test_compaction_bounds_superseded_rows_and_skips_large_partition(spark, tmp_path):
    log = _make_change_log(spark, tmp_path)
    assert log.read().isEmpty()
    log.append(make_df(spark, [(key, 0) for key in range(20_000)], COLUMNS), 0)
    for batch_id in range(1, 12):
        log.append(make_df(spark, [(0, batch_id), (1, batch_id)], COLUMNS), batch_id)
        assert len(list(tmp_path.glob("batches=*"))) <= 4
    assert (tmp_path / "batches=0-0").exists()
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 20_006
    )
    assert_rows_equal(log.read(), [(key, 11 * (key < 2)) for key in range(20_000)])


@pytest.mark.parametrize("moves", [1, 4, 7])
def test_interrupted_compaction_preserves_rows_and_existing_files(
    spark, tmp_path, moves
):
    def append_batch(batch_id):
        _make_change_log(spark, tmp_path).append(
            make_df(spark, [(batch_id, batch_id), (9, batch_id)], COLUMNS), batch_id
        )

    for batch_id in range(3):
        append_batch(batch_id)
    existing_files = {file.name for file in tmp_path.rglob("*.parquet")}
    with stop_at_move(moves), pytest.raises(InterruptedError):
        append_batch(3)
    append_batch(3)
    assert_rows_equal(
        _make_change_log(spark, tmp_path).read(),
        [(0, 0), (1, 1), (2, 2), (3, 3), (9, 3)],
    )
    assert existing_files <= {file.name for file in tmp_path.rglob("*.parquet")}
