"""Aggregate panels to one row per store and date, ignoring rows where either key is null."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillbook.functions.missing import all_not_null
from tillbook.functions.retail import is_open, planned_event_flags
from tillbook.schemas import STORE_DAY


def drop_null_keys(panel: DataFrame) -> DataFrame:
    """Drop rows with a null store ID or date."""
    return panel.filter(all_not_null(*STORE_DAY))


def store_date_window() -> WindowSpec:
    """Return a per-store window ordered by date, with range frames measured in calendar days."""
    return Window.partitionBy("store_id").orderBy(F.unix_date("date"))


def _event_flag_aggregates() -> list[Column]:
    return [F.max(event).alias(name) for name, event in planned_event_flags().items()]


def compute_daily_means(history: DataFrame) -> DataFrame:
    """Average non-null sales per store-day and flag each planned event set on any of those rows."""
    valid_rows = drop_null_keys(history).filter(F.col("sales").isNotNull())
    return valid_rows.groupBy(*STORE_DAY).agg(
        F.avg("sales").alias("sales"), *_event_flag_aggregates()
    )


def compute_open_day_means(history: DataFrame) -> DataFrame:
    """Apply ``compute_daily_means`` to open days to produce the forecast training data."""
    return compute_daily_means(history.filter(is_open()))


def planned_days(horizon: DataFrame) -> DataFrame:
    """Return event flags per horizon store-day, with ``closed`` set if all its rows are closed."""
    all_closed = F.bool_and(F.col("open").eqNullSafe(0))
    return (
        drop_null_keys(horizon)
        .groupBy(*STORE_DAY)
        .agg(all_closed.alias("closed"), *_event_flag_aggregates())
    )
