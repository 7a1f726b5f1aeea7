"""Test report upserts for idempotency, batch ordering and failure recovery."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests import tiny
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    rows_moved,
    run_sql,
    settings,
    stop_at_move,
    tuples,
    write_tables,
)
from tillbook.plans.catalog import get_reference_sql
from tillbook.plans.exports.jobs import refresh_history_export, upsert_day_reports
from tillbook.preparation import updates
from tillbook.schemas import HISTORY_SCHEMA, REPORTS_SCHEMA
from tillbook.sources import folders
from tillbook.sources.tables import read_history, read_reports


def test_upsert_is_idempotent_with_out_of_order_and_interrupted_batches(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    reports = read_reports(spark, awkward_dir)
    is_recent = F.day("received_at") >= 25
    updates.init_history_table(read_history(spark, awkward_dir), output_dir)
    updates.upsert_reports(reports.filter(is_recent), output_dir)
    with stop_at_move(7), pytest.raises(InterruptedError):
        updates.upsert_reports(reports.filter(~is_recent), output_dir)

    merged = updates.upsert_reports(reports.filter(~is_recent), output_dir)
    assert_matches_sql(merged, awkward_dir, get_reference_sql(upsert_day_reports))
    replayed = upsert_day_reports(spark, awkward_dir, output_dir)
    assert_matches_sql(replayed, awkward_dir, get_reference_sql(upsert_day_reports))

    null_key_sql = (
        "SELECT DISTINCT * FROM day_reports WHERE store_id IS NULL OR date IS NULL"
    )
    quarantined = spark.read.parquet(f"{output_dir}/quarantine").drop("load")
    assert_rows_equal(quarantined, run_sql(awkward_dir, null_key_sql)[1])


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    def make_row(month, sales):
        return "store_1", date(2024, month, 1), sales, 1, 1, 0, "0", 0

    tables = {
        "store_days": [*tiny.HISTORY, make_row(2, 10), make_row(2, 20)],
        "store_meta": tiny.STORES,
    }
    received_at = datetime(2024, 3, 2)
    reports = [
        (1, received_at, *make_row(2, 500)),
        (2, received_at, *make_row(2, 7)),
        (3, received_at, *make_row(3, 9)),
    ]
    without_reports = write_tables(tmp_path / "before", **tables)
    with_reports = write_tables(tmp_path / "after", **tables, day_reports=reports)
    output_dir = tmp_path / "export"
    export_dir = output_dir / updates.MONTHLY_EXPORT

    def get_january_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (export_dir / "month=2024-01").iterdir()
        }

    refresh_history_export(spark, without_reports, str(output_dir))
    initial_mtimes = get_january_mtimes()
    # Fail after the old February partition is moved out but before its replacement is moved in.
    with stop_at_move(6), pytest.raises(InterruptedError):
        refresh_history_export(spark, with_reports, str(output_dir))
    months = refresh_history_export(spark, with_reports, str(output_dir)).drop(
        "rows_before"
    )

    assert_rows_equal(
        months,
        [
            ("2024-01", 15, 1785, False),
            ("2024-02", 1, 7, True),
            ("2024-03", 1, 9, True),
        ],
    )
    assert get_january_mtimes() == initial_mtimes
    february = spark.read.parquet(str(export_dir / "month=2024-02"))
    assert tuples(february) == [(*make_row(2, 7), "a", "a", 100.0)]


def test_unrelated_directories_are_not_treated_as_existing_export(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "logs").mkdir()
    (tmp_path / updates.MONTHLY_EXPORT / "notes").mkdir(parents=True)
    months = refresh_history_export(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(months, awkward_dir, get_reference_sql(refresh_history_export))


def test_stale_report_does_not_overwrite_newer_report(spark, tmp_path):
    runs = [(9, 900, 900), (2, 200, 900), (10, 5, 5)]
    for run_index, (received_day, sales, expected_sales) in enumerate(runs):
        history_row = ("store_1", date(2024, 3, 1), sales, 1, 1, 0, "0", 0)
        report = (run_index, datetime(2024, 3, received_day), *history_row)
        data_dir = write_tables(
            tmp_path / str(run_index), **tiny.TABLES, day_reports=[report]
        )
        months = refresh_history_export(spark, data_dir, str(tmp_path / "out"))
        assert_rows_equal(
            months.select("month", "sales_after"),
            [("2024-01", 1785), ("2024-03", expected_sales)],
        )


def test_large_upsert_avoids_full_shuffle_of_affected_partitions(
    spark, stores, tmp_path
):
    keys = [(f"s{n}", tiny.jan(day)) for n in range(1_000) for day in range(1, 31)]
    history = make_df(
        spark, [(*key, 1, 1, 1, 0, "0", 0) for key in keys], HISTORY_SCHEMA
    )
    received_at = datetime(2024, 2, 1)
    rows = [
        (n, received_at, *key, 2, 1, 1, 0, "0", 0) for n, key in enumerate(keys[::60])
    ]
    reports = make_df(spark, rows, REPORTS_SCHEMA)
    output_dir = str(tmp_path)
    updates.init_monthly_export(history, stores, output_dir)
    updates.init_history_table(history, output_dir)
    low_threshold_conf = {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    with settings(spark, low_threshold_conf), rows_moved(spark) as metrics:
        months = updates.refresh_monthly_export(reports, stores, output_dir)
        merged = updates.upsert_reports(reports, output_dir)
    assert_rows_equal(months, [("2024-01", 30_000, 30_000, 30_500, True)])
    sales_by_action = merged.groupBy("action").agg(F.sum("sales"))
    assert_rows_equal(
        sales_by_action, [(updates.KEPT, 29_500), (updates.UPDATED, 1_000)]
    )
    assert metrics["shuffled"] < len(keys) / 2


def test_partitioned_write_avoids_sort(spark, tmp_path):
    df = spark.range(1_000).withColumn("month", F.col("id") % 26)
    initial_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    with rows_moved(spark) as metrics:
        folders.create_table(df, str(tmp_path), "table", "month")
        folders.publish_partitions(df, str(tmp_path / "table"), "month")
    assert metrics["memory"] == 0
    assert_rows_equal(spark.read.parquet(str(tmp_path / "table")), tuples(df))
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == initial_max_writers
    )


def test_task_can_write_more_partitions_than_max_concurrent_writers(spark, tmp_path):
    df = spark.range(1_000, numPartitions=1).withColumn("month", F.col("id") % 70)
    folders.create_table(df, str(tmp_path), "table", "month")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "table")), tuples(df))
