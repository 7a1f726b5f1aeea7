"""Streaming metrics and alerts for the daily report feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.analysis.stores import compute_sales_fences
from tillbook.functions.missing import all_not_null, is_distinct_from
from tillbook.functions.retail import is_active_while_closed, is_closed, is_open
from tillbook.functions.stats import total
from tillbook.operators.distribution import outlier_side
from tillbook.operators.effects import rolling_mean
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import stack
from tillbook.sources.folders import finish_publishing, publish_tables, read_published
from tillbook.sources.paths import exists
from tillbook.streaming.runner import deduplicate_report_stream, start

DAILY_TOTALS_TABLE = "daily_totals"
HOURLY_QUALITY_TABLE = "hourly_quality"
OUTLIER_BOUNDS_TABLE = "fences"
ALERTS_TABLE = "alerts"

_DAILY_TOTALS_SCHEMA = "date date, n_reports bigint, sales bigint, rolling_7 double"
_HOURLY_QUALITY_SCHEMA = (
    "received_date date, received_hour int, n_deliveries bigint, n_reports bigint, "
    "n_incomplete bigint, n_closed_violations bigint, n_late bigint"
)
_ALERTS_SCHEMA = (
    "report_id bigint, store_id string, date date, sales bigint, alert string"
)


def start_daily_totals(
    reports: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily report counts and sales totals, with a seven-row rolling mean of sales."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        trend = rolling_mean(batch_df, "date", "sales")
        publish_tables(batch_df.sparkSession, {DAILY_TOTALS_TABLE: trend}, output_dir)

    daily_totals = (
        deduplicate_report_stream(
            reports.filter(all_not_null("date")).select("report_id", "date", "sales")
        )
        .groupBy("date")
        .agg(F.count("*").alias("n_reports"), total("sales").alias("sales"))
    )
    return start(
        daily_totals.writeStream.outputMode("complete").foreachBatch(write_batch),
        output_dir,
        interval,
    )


def read_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the daily totals written by ``start_daily_totals``."""
    schema = StructType.fromDDL(_DAILY_TOTALS_SCHEMA)
    return read_published(spark, f"{output_dir}/{DAILY_TOTALS_TABLE}", schema)


def start_quality_monitor(
    reports: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of deliveries and unique, incomplete, inconsistent or late reports."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        publish_tables(
            batch_df.sparkSession, {HOURLY_QUALITY_TABLE: batch_df}, output_dir
        )

    received_date = F.col("received_at").cast("date")
    checks = {
        "n_reports": F.lit(True),
        "n_incomplete": ~all_not_null(*reports.columns),
        "n_closed_violations": is_active_while_closed(),
        "n_late": F.datediff(received_date, "date") > 1,
    }
    quality_flags = reports.select(
        "report_id",
        "received_at",
        *(check.alias(name) for name, check in checks.items()),
    )
    deliveries = reports.select("received_at", F.lit(True).alias("n_deliveries"))
    hourly_counts = (
        stack([deliveries, deduplicate_report_stream(quality_flags)])
        .groupBy(
            received_date.alias("received_date"),
            F.hour("received_at").alias("received_hour"),
        )
        .agg(*(F.count_if(name).alias(name) for name in ("n_deliveries", *checks)))
    )
    return start(
        hourly_counts.writeStream.outputMode("complete").foreachBatch(write_batch),
        output_dir,
        interval,
    )


def read_quality_monitor(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the hourly data quality metrics written by ``start_quality_monitor``."""
    schema = StructType.fromDDL(_HOURLY_QUALITY_SCHEMA)
    return read_published(spark, f"{output_dir}/{HOURLY_QUALITY_TABLE}", schema)


def start_sales_alerts(
    reports: DataFrame, history: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append alerts for sales on closed days or outside the store's outlier bounds on open days.

    The bounds are computed from ``history`` on the first run and saved so that restarts use the
    same thresholds. Reports are filtered before deduplication, so only alerts are kept in state.
    """
    spark = history.sparkSession
    finish_publishing(spark, output_dir)
    if not exists(spark, f"{output_dir}/{OUTLIER_BOUNDS_TABLE}"):
        publish_tables(
            spark, {OUTLIER_BOUNDS_TABLE: compute_sales_fences(history)}, output_dir
        )
    outlier_bounds = spark.read.parquet(f"{output_dir}/{OUTLIER_BOUNDS_TABLE}")

    sales = F.col("sales")
    alert_type = F.when(
        is_closed() & is_distinct_from(sales, 0), "closed_with_sales"
    ).when(is_open(), outlier_side(sales, F.col("fence_low"), F.col("fence_high")))
    alerts = (
        lookup(reports, outlier_bounds, ["store_id"], keys_like=history)
        .select("report_id", "store_id", "date", sales, alert_type.alias("alert"))
        .filter(all_not_null("alert"))
    )
    writer = deduplicate_report_stream(alerts).writeStream.format("parquet")
    return start(
        writer.option("path", f"{output_dir}/{ALERTS_TABLE}"), output_dir, interval
    )


def read_sales_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts written by ``start_sales_alerts``."""
    return read_published(
        spark, f"{output_dir}/{ALERTS_TABLE}", StructType.fromDDL(_ALERTS_SCHEMA)
    )
