"""Incrementally update tables from the daily report feed, writing only each batch's changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tillbook.analysis.store_days import drop_null_keys
from tillbook.functions.day_blocks import (
    day_block_index,
    bitmap_to_dates,
    day_bitmap_agg,
    bitmap_difference,
)
from tillbook.functions.missing import all_not_null
from tillbook.operators.continuity import with_missing_days
from tillbook.operators.joins import enrich, fits_broadcast, lookup
from tillbook.preparation.deliveries import QUARANTINE
from tillbook.preparation.inputs import clean_stores
from tillbook.preparation.updates import latest_version
from tillbook.schemas import HISTORY_SCHEMA, MERGED_SCHEMA, REPORTS_SCHEMA, STORE_DAY
from tillbook.sources import folders
from tillbook.sources.change_log import ChangeLog
from tillbook.streaming.runner import (
    create_foreach_batch_writer,
    deduplicate_report_stream,
    start,
)

MERGED_REPORTS_TABLE = "merged_reports"
LATEST_STORE_DAYS_TABLE = "latest_store_days"
CALENDAR_TABLE = "calendar"

_MERGED_REPORTS_SCHEMA = StructType([REPORTS_SCHEMA["report_id"], *MERGED_SCHEMA])
_LATEST_STORE_DAYS_SCHEMA = StructType(
    [
        *HISTORY_SCHEMA,
        REPORTS_SCHEMA["report_id"],
        StructField("n_versions", LongType()),
    ]
)
_CALENDAR_SCHEMA = StructType(
    [
        HISTORY_SCHEMA["store_id"],
        StructField("block", IntegerType()),
        StructField("in_history", LongType()),
        StructField("reported", LongType()),
    ]
)


def start_enriched_export(
    reports: DataFrame, stores: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated reports enriched with cleaned store attributes."""
    store_attributes = clean_stores(stores)
    lookup_join = partial(lookup, small=fits_broadcast(store_attributes))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_reports = enrich(
            batch_df, store_attributes, "store_id", join=lookup_join
        )
        folders.publish_load(
            enriched_reports, f"{output_dir}/{MERGED_REPORTS_TABLE}", batch_id
        )

    unique_reports = deduplicate_report_stream(reports.drop("received_at"))
    return start(
        create_foreach_batch_writer(unique_reports, "append", write_batch),
        output_dir,
        interval,
    )


def read_enriched_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the enriched reports written by ``start_enriched_export``."""
    return folders.read_published(
        spark, f"{output_dir}/{MERGED_REPORTS_TABLE}", _MERGED_REPORTS_SCHEMA
    )


def _get_latest_store_days_changelog(spark: SparkSession, output_dir: str) -> ChangeLog:
    """Return the changelog that resolves each store-day to its latest record.

    Every update increases ``n_versions``, so the row with the highest value is current.
    """
    value_cols = [
        name
        for name in _LATEST_STORE_DAYS_SCHEMA.names
        if name not in (*STORE_DAY, "n_versions")
    ]

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_record = F.max(F.struct("n_versions", *value_cols)).alias("newest")
        return df.groupBy(*STORE_DAY).agg(latest_record).select(*STORE_DAY, "newest.*")

    return ChangeLog(
        spark,
        f"{output_dir}/{LATEST_STORE_DAYS_TABLE}",
        _LATEST_STORE_DAYS_SCHEMA,
        get_latest_records,
    )


def start_latest_store_days(
    reports: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest report per store-day and quarantine reports with a null store or date."""
    changelog = _get_latest_store_days_changelog(reports.sparkSession, output_dir)
    has_keys = all_not_null(*STORE_DAY)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        null_key_reports = batch_df.filter(~has_keys).select(*REPORTS_SCHEMA.names)
        folders.publish_load(null_key_reports, f"{output_dir}/{QUARANTINE}", batch_id)
        changelog.append(batch_df.filter(has_keys), batch_id)

    # Group reports with a null store or date by report_id so that each is emitted once.
    fallback_key = F.when(~has_keys, F.col("report_id")).alias("own_group")
    latest_reports = (
        deduplicate_report_stream(reports)
        .groupBy(*STORE_DAY, fallback_key)
        .agg(latest_version().alias("latest"), F.count("*").alias("n_versions"))
        .select(*STORE_DAY, "latest.*", "n_versions")
    )
    return start(
        create_foreach_batch_writer(latest_reports, "update", write_batch),
        output_dir,
        interval,
    )


def read_latest_store_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest report per store-day, as written by ``start_latest_store_days``."""
    return _get_latest_store_days_changelog(spark, output_dir).read()


def _build_day_bitmaps(df: DataFrame, reported: bool) -> DataFrame:
    return (
        drop_null_keys(df)
        .groupBy("store_id", day_block_index("date").alias("block"))
        .agg(
            day_bitmap_agg("date", F.lit(not reported)).alias("in_history"),
            day_bitmap_agg("date", F.lit(reported)).alias("reported"),
        )
    )


def _get_calendar_changelog(spark: SparkSession, output_dir: str) -> ChangeLog:
    def merge_bitmaps(df: DataFrame) -> DataFrame:
        bitmap_aggs = (
            F.bit_or(name).alias(name) for name in ("in_history", "reported")
        )
        return df.groupBy("store_id", "block").agg(*bitmap_aggs)

    return ChangeLog(
        spark, f"{output_dir}/{CALENDAR_TABLE}", _CALENDAR_SCHEMA, merge_bitmaps
    )


def start_continuity_monitor(
    reports: DataFrame, history: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a per-store calendar of the dates covered by the history and by reports.

    The calendar is stored as bitmaps. Setting a bit is idempotent, so duplicate reports and
    replayed batches require no deduplication state.
    """
    changelog = _get_calendar_changelog(reports.sparkSession, output_dir)
    changelog.append(_build_day_bitmaps(history, reported=False), 0)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changelog.append(_build_day_bitmaps(batch_df, reported=True), batch_id + 1)

    return start(
        create_foreach_batch_writer(reports.select(*STORE_DAY), "append", write_batch),
        output_dir,
        interval,
    )


def read_continuity_monitor(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each store's date range and counts of missing, added and backfilled days.

    ``days_added`` counts reported dates absent from the history. ``gaps_closed`` counts those that
    fall within the store's historical date range.
    """
    block = F.col("block")
    in_history = F.col("in_history")
    reported = F.col("reported")
    store_window = Window.partitionBy("store_id")
    blocks = (
        _get_calendar_changelog(spark, output_dir)
        .read()
        .select(
            "store_id",
            bitmap_to_dates(block, in_history).alias("old"),
            bitmap_to_dates(block, bitmap_difference(reported, in_history)).alias(
                "added"
            ),
        )
        .select(
            "store_id",
            "added",
            (F.size("old") + F.size("added")).alias("n_days"),
            F.min(F.array_min("old")).over(store_window).alias("old_start"),
            F.max(F.array_max("old")).over(store_window).alias("old_end"),
        )
    )
    backfilled_dates = F.filter(
        "added", lambda day: day.between(F.col("old_start"), F.col("old_end"))
    )
    date_ranges = blocks.groupBy("store_id").agg(
        F.min(F.least("old_start", F.array_min("added"))).alias("start_date"),
        F.max(F.greatest("old_end", F.array_max("added"))).alias("end_date"),
        F.sum("n_days").alias("actual_days"),
        F.sum(F.size("added")).alias("days_added"),
        F.sum(F.size(backfilled_dates)).alias("gaps_closed"),
    )
    return with_missing_days(date_ranges).select(
        "store_id",
        "start_date",
        "end_date",
        "missing_days",
        "days_added",
        "gaps_closed",
    )
