"""Exact quantiles and summary statistics for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory. This module
instead computes the number of values preceding each value, then uses a regular aggregation to
select the two values on either side of each quantile position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null, nan_to_null
from tillbook.functions.stats import ratio, total, is_non_constant
from tillbook.operators.skew import max_group_rows, shuffle_partitions

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MEDIAN = {"median": 0.5}

_MIN_BUCKETS_PER_DOUBLING = 32


def summarise(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
    weight: str | None = None,
    split: Column | bool = True,
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``std``, ``min``, named quantiles and ``max`` per group.

    Quantile p is linearly interpolated at position p(n-1) of the n sorted values. Missing values
    and rows with a null in ``by`` are skipped. ``weight`` names a frequency weight column. If
    ``by`` is empty, the result always has exactly one row.

    ``split`` selects the groups to distribute across multiple tasks: all, none, or those matching
    a condition on the ``by`` columns. With very many small groups, use ``skew.hot_key_condition``.
    """
    if isinstance(split, Column):
        large_group_stats = summarise(
            df.filter(split), by, column, quantiles, weight, True
        )
        return large_group_stats.unionByName(
            summarise(df.filter(~split), by, column, quantiles, weight, False)
        )
    value = nan_to_null(df, column)
    row_weight = F.when(value.isNull(), 0).otherwise(
        1 if weight is None else F.col(weight)
    )
    values = df.filter(all_not_null(*by)).select(
        *by, value.alias("_value"), row_weight.alias("_n")
    )
    ranked = (
        _rank_within_buckets(values, by)
        if split
        else _rank_within_groups(values, by, "_value", _mass())
    )
    return _statistics(ranked, by, quantiles)


def column_summary(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
    weight: str | None = None,
) -> Row:
    """Eagerly run ``summarise`` over a whole column and return its single row."""
    is_large = df.count() > max_group_rows(df.sparkSession)
    return summarise(df, [], column, quantiles, weight, split=is_large).first()


def _mass() -> Column:
    return F.col("_value").cast("double") * F.col("_n")


def _rank_within_groups(
    df: DataFrame, by: Sequence[str], order_col: str, weighted_value: Column
) -> DataFrame:
    """Add the number of values preceding each row, along with its group's value count and mean."""
    ordered_window = Window.partitionBy(*by).orderBy(order_col)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_size = F.sum("_n").over(group_window)
    return df.withColumns(
        {
            "_before": F.sum("_n").over(running_window) - F.col("_n"),
            "_size": group_size,
            "_mean": ratio(F.sum(weighted_value).over(group_window), group_size),
        }
    )


def _rank_within_buckets(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rank like ``_rank_within_groups``, but sort distinct values within narrow buckets.

    Buckets are log-scaled, with at least one per shuffle partition between any value and its
    double. Only the bucket totals go to a single task, to compute each bucket's offset within its
    group.
    """
    numeric_value = F.coalesce(F.col("_value").cast("double"), F.lit(0.0))
    buckets_per_doubling = max(
        shuffle_partitions(values.sparkSession), _MIN_BUCKETS_PER_DOUBLING
    )
    bucket = F.floor(
        F.signum(numeric_value)
        * F.log2(F.abs(numeric_value) + 1)
        * buckets_per_doubling
    )
    keys = [*by, "_band"]
    value_counts = (
        values.groupBy(*by, "_value")
        .agg(F.sum("_n").alias("_n"))
        # A non-nullable bucket keeps both uses of this plan identical, so Spark runs it only once.
        .withColumn("_band", F.coalesce(bucket, F.lit(0)))
        .repartition(*keys)
    )
    bucket_totals = value_counts.groupBy(keys).agg(
        F.sum(_mass()).alias("_mass"), F.sum("_n").alias("_n")
    )
    offsets = _rank_within_groups(bucket_totals, by, "_band", F.col("_mass")).drop(
        "_mass", "_n"
    )
    running_window = (
        Window.partitionBy(keys)
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_count = F.col("_before") + F.sum("_n").over(running_window) - F.col("_n")
    return value_counts.join(offsets.hint("merge"), keys).withColumn(
        "_before", preceding_count
    )


def _statistics(
    ranked: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    value = F.col("_value")
    count = total("_n")
    deviation = value - F.col("_mean")
    sum_of_squares = F.when(
        is_non_constant(value), F.sum(deviation * deviation * F.col("_n"))
    ).otherwise(0.0)
    return ranked.groupBy(*by).agg(
        count.alias("count"),
        F.max("_mean").alias("mean"),
        F.sqrt(ratio(sum_of_squares, count - 1)).alias("std"),
        F.min(value).alias("min"),
        *(
            _quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
        F.max(value).alias("max"),
    )


def _quantile(probability: float) -> Column:
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {probability}")
    value = F.col("_value").cast("double")
    position = (F.col("_size") - 1) * float(probability)
    lower = F.max(F.when(F.col("_before") <= F.floor(position), value))
    upper = F.max(F.when(F.col("_before") <= F.ceil(position), value))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(lower + fraction * (upper - lower))
