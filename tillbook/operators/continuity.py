"""Completeness checks and gap detection for daily time series in panel data.

Each series is checked between its own first and last date, so a late start or early end is not a
gap. Unless stated otherwise, rows with a null key or date are ignored and duplicate dates count
once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import date_spine
from tillbook.functions.day_blocks import (
    day_block_index,
    day_bitmap_agg,
    bitmap_to_date_ranges,
)
from tillbook.functions.missing import all_not_null
from tillbook.functions.stats import total
from tillbook.operators.ordering import preview
from tillbook.operators.quantiles import summarise
from tillbook.operators.reshape import concat_columns
from tillbook.operators.skew import shuffle_partitions


def date_coverage(df: DataFrame, date_column: str) -> DataFrame:
    """Return one row with the table's ``start_date``, ``end_date`` and distinct ``n_dates``."""
    return (
        df.select(date_column)
        .distinct()
        .agg(
            F.min(date_column).alias("start_date"),
            F.max(date_column).alias("end_date"),
            F.count(date_column).alias("n_dates"),
        )
    )


def series_spans(
    df: DataFrame, key: str, date_column: str, **count_conditions: Column
) -> DataFrame:
    """Return ``start_date``, ``end_date`` and distinct ``actual_days`` per key, including null.

    Each keyword argument adds a column of that name counting the rows that match its condition.
    """
    blocks = df.groupBy(key, day_block_index(date_column).alias("_block")).agg(
        F.min(date_column).alias("start_date"),
        F.max(date_column).alias("end_date"),
        F.bit_count(day_bitmap_agg(date_column)).alias("actual_days"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    return blocks.groupBy(key).agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        *(total(name).alias(name) for name in ("actual_days", *count_conditions)),
    )


def series_sizes(
    df: DataFrame, key: str, date_column: str, **count_conditions: Column
) -> DataFrame:
    """Return ``series_spans`` plus ``n_rows`` and ``duplicate_keys`` (rows beyond one per date).

    Null counts as one distinct date here. Duplicate dates are counted without shuffling them.
    """
    spans = series_spans(
        df,
        key,
        date_column,
        n_rows=F.lit(True),
        undated=~all_not_null(date_column),
        **count_conditions,
    )
    distinct_dates = F.col("actual_days") + F.least("undated", F.lit(1))
    return spans.withColumn("duplicate_keys", F.col("n_rows") - distinct_dates).drop(
        "undated"
    )


def with_missing_days(spans: DataFrame) -> DataFrame:
    """Add ``expected_days`` and ``missing_days`` counts to series spans."""
    expected_days = (F.datediff("end_date", "start_date") + 1).cast("bigint")
    return spans.withColumns(
        {
            "expected_days": expected_days,
            "missing_days": expected_days - F.col("actual_days"),
        }
    )


def continuity_report(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Return the date range and the actual, expected and missing day counts for each series."""
    return with_missing_days(
        series_spans(df.filter(all_not_null(key, date_column)), key, date_column)
    )


def gap_distribution(report: DataFrame) -> DataFrame:
    """Count series (``n_keys``) per ``missing_days`` value in a continuity report, including 0."""
    return (
        report.groupBy("missing_days")
        .agg(F.count("*").alias("n_keys"))
        .orderBy("missing_days")
    )


def gap_summary(report: DataFrame) -> DataFrame:
    """Aggregate a continuity report to one row: ``n_checked``, ``n_with_gaps``, ``all_complete``."""
    n_with_gaps = F.count_if(F.col("missing_days") > 0)
    return report.agg(
        F.count("*").alias("n_checked"),
        n_with_gaps.alias("n_with_gaps"),
        (n_with_gaps == 0).alias("all_complete"),
    )


def first_gapped_keys(report: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Return a continuity report's first ``n`` series with gaps, ordered by key, not gap size."""
    return preview(
        report.filter(F.col("missing_days") > 0).select(key, "missing_days"), [key], n
    )


def _runs_within_blocks(blocks: DataFrame, key: str) -> DataFrame:
    """Return consecutive-day runs per block, with the preceding run's end date as ``previous``."""
    # Shuffle before unpacking, with a fixed partition count: bitmaps are too dense to coalesce by size.
    repartitioned = blocks.repartition(shuffle_partitions(blocks.sparkSession), key)
    runs = repartitioned.select(
        key, F.inline(bitmap_to_date_ranges(F.col("block"), F.col("days")))
    )
    window = Window.partitionBy(key).orderBy("first")
    return runs.withColumn("previous", F.lag("last").over(window))


def consecutive_day_runs(blocks: DataFrame, key: str) -> DataFrame:
    """Return maximal runs of consecutive days, given ``days`` bitmaps per key and ``block``."""
    is_run_start = F.when(F.datediff("first", "previous") == 1, 0).otherwise(1)
    run_id = F.sum(is_run_start).over(Window.partitionBy(key).orderBy("first"))
    return (
        _runs_within_blocks(blocks, key)
        .withColumn("run", run_id)
        .groupBy(key, "run")
        .agg(F.min("first").alias("start_date"), F.max("last").alias("end_date"))
        .withColumn("n_days", F.datediff("end_date", "start_date") + 1)
        .drop("run")
    )


def _observed_block_runs(df: DataFrame, key: str, date_column: str) -> DataFrame:
    blocks = df.filter(all_not_null(key, date_column)).groupBy(
        key, day_block_index(date_column).alias("block")
    )
    return _runs_within_blocks(
        blocks.agg(day_bitmap_agg(date_column).alias("days")), key
    )


def gap_runs(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``n_days`` for each run of consecutive missing days."""
    gaps = _observed_block_runs(df, key, date_column).select(
        key,
        F.date_add("previous", 1).alias("gap_start"),
        F.date_sub("first", 1).alias("gap_end"),
        (F.datediff("first", "previous") - 1).alias("n_days"),
    )
    return gaps.filter(F.col("n_days") > 0)


def missing_dates(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Return one row per series and ``missing_date``."""
    days = F.explode(date_spine("gap_start", "gap_end"))
    return gap_runs(df, key, date_column).select(key, days.alias("missing_date"))


def isolated_dates(
    df: DataFrame, key: str, date_column: str, min_distance: int = 28
) -> DataFrame:
    """Return dates at least ``min_distance`` days from any other date in their series.

    The distance to the nearest date is returned as ``days_to_nearest``.
    """
    if min_distance < 2:
        raise ValueError("A date next to another one is not isolated")
    next_run_start = F.lead("first").over(Window.partitionBy(key).orderBy("first"))
    days_to_nearest = F.least(
        F.datediff("first", "previous"), F.datediff(next_run_start, "last")
    )
    return (
        _observed_block_runs(df, key, date_column)
        .withColumn("days_to_nearest", days_to_nearest)
        .filter(
            (F.col("first") == F.col("last"))
            & (F.col("days_to_nearest") >= min_distance)
        )
        .select(key, F.col("first").alias(date_column), "days_to_nearest")
    )


def observations_per_key(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Count non-null dates per key as ``n_obs``, including duplicates. The count may be 0."""
    return (
        df.filter(all_not_null(key))
        .groupBy(key)
        .agg(F.count(date_column).alias("n_obs"))
    )


def count_complete_keys(observations: DataFrame) -> DataFrame:
    """Return one row with ``n_complete``, the number of keys that have the maximum ``n_obs``."""
    histogram = observations.groupBy("n_obs").count()
    return histogram.agg(
        F.coalesce(F.max_by("count", "n_obs"), F.lit(0)).alias("n_complete")
    )


def panel_balance(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Return one row with ``n_keys``, statistics of observations per key, and ``n_complete``."""
    observations = observations_per_key(df, key, date_column).select(
        F.col("n_obs").cast("double")
    )
    statistics = summarise(observations, [], "n_obs").withColumnRenamed(
        "count", "n_keys"
    )
    return concat_columns(statistics, count_complete_keys(observations))
