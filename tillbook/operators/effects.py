"""Grouped and time series aggregations of a measure. Rows with a missing group key are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import WEEKDAYS, day_name
from tillbook.functions.missing import all_not_null, nan_to_null
from tillbook.functions.stats import ratio, total
from tillbook.operators.quantiles import MEDIAN, summarise
from tillbook.operators.reshape import reindex
from tillbook.operators.tallies import copies


def _drop_missing_group_keys(df: DataFrame, by: str) -> DataFrame:
    return df.filter(nan_to_null(df, by).isNotNull())


def group_ranges(
    df: DataFrame, by: str, measures: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute ``<measure>_min``, ``<measure>_max`` and ``<measure>_mean`` per group.

    ``weight`` names a frequency column: the number of rows each input row represents.
    """

    def weighted_mean(value: Column) -> Column:
        row_weight = F.when(value.isNotNull(), copies(weight))
        return ratio(F.sum(value.cast("double") * row_weight), F.sum(row_weight))

    agg_exprs = (
        agg_func(nan_to_null(df, measure)).alias(f"{measure}_{suffix}")
        for measure in measures
        for suffix, agg_func in (
            ("min", F.min),
            ("max", F.max),
            ("mean", weighted_mean),
        )
    )
    return _drop_missing_group_keys(df, by).groupBy(by).agg(*agg_exprs)


def group_mean(
    df: DataFrame, by: str, measure: str, where: Column | None = None
) -> DataFrame:
    """Compute ``mean_<measure>`` per group over the rows matching ``where``."""
    filtered = _drop_missing_group_keys(df if where is None else df.filter(where), by)
    return filtered.groupBy(by).agg(
        F.avg(nan_to_null(df, measure)).alias(f"mean_{measure}")
    )


def group_effect(df: DataFrame, by: str, measure: str) -> DataFrame:
    """Compute mean, exact median, sample standard deviation and count of ``measure`` per group."""
    stat_cols = (
        F.col(name).alias(f"{name}_{measure}") for name in ("mean", "median", "std")
    )
    return summarise(_drop_missing_group_keys(df, by), [by], measure, MEDIAN).select(
        by, *stat_cols, "count"
    )


def weekday_profile(
    df: DataFrame, date_col: str, measure: str, where: Column | None = None
) -> DataFrame:
    """Return ``weekday_no``, ``weekday`` and ``mean_<measure>`` for all 7 days, Monday first."""
    means = group_mean(
        df.withColumn("weekday", day_name(date_col)), "weekday", measure, where
    )
    return reindex(means, "weekday", WEEKDAYS).withColumnRenamed(
        "ordinal", "weekday_no"
    )


def daily_totals(
    df: DataFrame, date_col: str, measure: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``measure`` per group and date. The sum is 0 if all values are missing."""
    filtered = df.filter(all_not_null(*by, date_col))
    return filtered.groupBy(*by, date_col).agg(
        total(nan_to_null(df, measure)).alias(measure)
    )


def rolling_mean(
    df: DataFrame,
    order_by: str,
    column: str,
    window: int = 7,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``rolling_<window>``, the mean of the last ``window`` rows, or null if any is missing.

    The window is measured in rows, not days. Each series is sorted in a single task, so pass the
    output of ``daily_totals``, which limits a series to one row per date.
    """
    value = nan_to_null(df, column)
    trailing = (
        Window.partitionBy(*partition_by).orderBy(order_by).rowsBetween(1 - window, 0)
    )
    mean = F.when(F.count(value).over(trailing) == window, F.avg(value).over(trailing))
    return df.withColumn(f"rolling_{window}", mean)
