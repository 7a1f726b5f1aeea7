"""Streaming jobs that process all available input and return the cumulative result.

When rerun with the same ``output_dir``, a job processes only files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import HISTORY_LINES, LINES_SCHEMA, REPORTS, REPORTS_SCHEMA
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import (
    parquet_table_exists,
    read_history,
    read_horizon,
    read_stores,
)
from tillbook.streaming import accuracy, files, monitors, tables
from tillbook.streaming.runner import read_table_stream


def _read_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, REPORTS, REPORTS_SCHEMA)


def stream_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored daily sales totals, counting each report once."""
    target_dir = output_dir or new_scratch_path(spark, "daily-totals")
    monitors.start_daily_totals(
        _read_report_stream(spark, data_dir), target_dir
    ).awaitTermination()
    return monitors.read_daily_totals(spark, target_dir)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track hourly data quality metrics: duplicates, nulls, inconsistencies and delays."""
    target_dir = output_dir or new_scratch_path(spark, "quality-monitor")
    monitors.start_quality_monitor(
        _read_report_stream(spark, data_dir), target_dir
    ).awaitTermination()
    return monitors.read_quality_monitor(spark, target_dir)


def stream_sales_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on reports with sales on a closed day or outside the store's outlier fences."""
    target_dir = output_dir or new_scratch_path(spark, "sales-alerts")
    history = read_history(spark, data_dir)
    monitors.start_sales_alerts(
        _read_report_stream(spark, data_dir), history, target_dir
    ).awaitTermination()
    return monitors.read_sales_alerts(spark, target_dir)


def stream_enriched_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each report with the cleaned store attributes and append it to the enriched history."""
    target_dir = output_dir or new_scratch_path(spark, "enriched-export")
    stores = read_stores(spark, data_dir)
    tables.start_enriched_export(
        _read_report_stream(spark, data_dir), stores, target_dir
    ).awaitTermination()
    return tables.read_enriched_export(spark, target_dir)


def stream_latest_store_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming reports into a table with the latest row per store-day."""
    target_dir = output_dir or new_scratch_path(spark, "latest-store-days")
    tables.start_latest_store_days(
        _read_report_stream(spark, data_dir), target_dir
    ).awaitTermination()
    return tables.read_latest_store_days(spark, target_dir)


def stream_continuity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track reported dates in a calendar table to identify stores with missing reports."""
    target_dir = output_dir or new_scratch_path(spark, "continuity")
    history = read_history(spark, data_dir)
    tables.start_continuity_monitor(
        _read_report_stream(spark, data_dir), history, target_dir
    ).awaitTermination()
    return tables.read_continuity_monitor(spark, target_dir)


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each store's weekday forecast and planned open status against reported actuals."""
    target_dir = output_dir or new_scratch_path(spark, "forecast-accuracy")
    history = read_history(spark, data_dir)
    horizon = read_horizon(spark, data_dir)
    forecasts = accuracy.forecast_by_weekday_mean(history, horizon)
    query = accuracy.start_forecast_accuracy(
        _read_report_stream(spark, data_dir), forecasts, target_dir
    )
    query.awaitTermination()
    return accuracy.read_forecast_accuracy(spark, target_dir)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new history from the lines table, or CSV if absent; return the per-file ledger."""
    target_dir = output_dir or new_scratch_path(spark, "file-ingest")
    if parquet_table_exists(spark, data_dir, HISTORY_LINES):
        lines = read_table_stream(spark, data_dir, HISTORY_LINES, LINES_SCHEMA)
        query = files.start_line_ingest(lines, target_dir)
    else:
        query = files.start_file_ingest(spark, data_dir, target_dir)
    query.awaitTermination()
    return files.read_ledger(spark, target_dir)
