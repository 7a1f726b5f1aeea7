"""Test that streaming results are consistent across batches, out-of-order data and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    stop_at_move,
    write_tables,
)
from tillbook.plans.catalog import jobs_of, get_reference_sql
from tillbook.plans.exports.jobs import ingest_history_files
from tillbook.plans.streams import jobs
from tillbook.schemas import HISTORY, HISTORY_LINES, HORIZON, REPORTS, STORES
from tillbook.streaming import tables
from tillbook.streaming.runner import read_table_stream

STREAMING_JOBS = jobs_of("streams")
N_BATCHES = 3


def _write_input_batch(data_dir: Path, batch_index: int) -> str:
    """Write every third row of each feed so that duplicates, versions and files span batches."""
    for name, rows in awkward.tables().items():
        is_streaming = name in (REPORTS, HISTORY_LINES)
        if is_streaming or (name in (HISTORY, HORIZON, STORES) and batch_index == 0):
            table_dir = data_dir / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            table = make_arrow_table(
                rows[batch_index::N_BATCHES] if is_streaming else rows,
                TABLE_SCHEMAS[name],
            )
            pq.write_table(table, table_dir / "_arriving")
            (table_dir / "_arriving").rename(table_dir / f"part-{batch_index}.parquet")
    return str(data_dir)


def _delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a failure just after a batch is written."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_recovers_from_interrupted_publish_without_data_loss(
    spark, awkward_dir, tmp_path
):
    job = jobs.stream_latest_store_days
    output_dir = str(tmp_path / "out")
    job(spark, _write_input_batch(tmp_path / "feed", 0), output_dir)
    with stop_at_move(4), pytest.raises(StreamingQueryException):
        job(spark, _write_input_batch(tmp_path / "feed", 1), output_dir)
    result = job(spark, _write_input_batch(tmp_path / "feed", 2), output_dir)
    assert_matches_sql(result, awkward_dir, get_reference_sql(job))


def test_running_stream_ingests_new_files_and_writes_one_file_per_batch(
    spark, awkward_dir, tmp_path
):
    reports = read_table_stream(
        spark, _write_input_batch(tmp_path / "feed", 0), REPORTS, TABLE_SCHEMAS[REPORTS]
    )
    output_dir = tmp_path / "out"
    query = tables.start_latest_store_days(
        reports, str(output_dir), interval="1 second"
    )
    try:
        for batch_index in range(1, N_BATCHES):
            query.processAllAvailable()
            _write_input_batch(tmp_path / "feed", batch_index)
        query.processAllAvailable()
    finally:
        query.stop()
    latest = tables.read_latest_store_days(spark, str(output_dir))
    assert_matches_sql(
        latest, awkward_dir, get_reference_sql(jobs.stream_latest_store_days)
    )
    assert len(latest.inputFiles()) == N_BATCHES


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    files = awkward.make_history_files()
    for names in (list(files)[:2], list(files)[2:]):
        landing_dir = awkward.write_input_files(
            tmp_path / "landing", {name: files[name] for name in names}
        )
        ingest_log = jobs.stream_file_ingest(spark, landing_dir, str(tmp_path / "out"))
    reference_dir = write_tables(
        tmp_path / "same", history_lines=awkward.make_line_rows(files)
    )
    assert_rows_equal(
        ingest_log,
        run_sql(reference_dir, get_reference_sql(jobs.stream_file_ingest))[1],
    )
    ids = spark.read.parquet(str(tmp_path / "out" / "records")).select("line_id")
    assert ids.distinct().count() == ids.count()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_latest_store_days, tables.LATEST_STORE_DAYS_TABLE),
        (jobs.stream_continuity, tables.CALENDAR_TABLE),
    ],
)
def test_small_batch_avoids_write_amplification(spark, tmp_path, job, table):
    def count_stored_rows():
        files = (tmp_path / "out" / table).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    input_dir = _write_input_batch(tmp_path / "feed", 0)
    job(spark, input_dir, str(tmp_path / "out"))
    initial_count = count_stored_rows()
    late_reports = make_arrow_table(
        awkward.make_report_rows()[1::N_BATCHES][:10], TABLE_SCHEMAS[REPORTS]
    )
    pq.write_table(late_reports, f"{input_dir}/{REPORTS}.parquet/late.parquet")
    job(spark, input_dir, str(tmp_path / "out"))
    assert initial_count < count_stored_rows() <= initial_count + 10
