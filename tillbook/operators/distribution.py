"""Histogram and box plot statistics. Missing values are excluded.

The optional ``weight`` names a frequency column: the number of rows each input row represents.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillbook.functions.missing import nan_to_null
from tillbook.functions.stats import IQR_MULTIPLIER, fences, total
from tillbook.operators.profile import column_range
from tillbook.operators.quantiles import QUARTILES, column_summary
from tillbook.operators.reshape import stack
from tillbook.operators.tallies import ROW_COUNT_COLUMN, copies, tally


def histogram(
    df: DataFrame, column: str, bins: int = 50, weight: str | None = None
) -> DataFrame:
    """Return the edges and ``count`` of each equal-width ``bin`` (0-based), including empty bins.

    Bins are left-closed, and the last also includes its right edge. A constant column uses a range
    of width 1 centred on its value, and a column with no values returns no rows. The range is
    computed eagerly in a first pass.
    """
    bounds = column_range(df, column).first()
    low, high = bounds.min or 0, bounds.max or 0
    start, span = (
        (float(low) - 0.5, 1.0) if low == high else (float(low), float(high - low))
    )

    counts = df.select(
        nan_to_null(df, column).alias("value"), copies(weight).alias("count")
    ).dropna()
    if low == high:
        bin_index = F.lit(bins // 2)
    elif isinstance(df.schema[column].dataType, IntegralType):
        bin_index = _exact_bin_index(F.col("value"), bounds, bins)
    else:
        bin_index = F.floor((F.col("value") - start) * bins / span)
    binned = counts.select(F.least(bin_index, F.lit(bins - 1)).alias("bin"), "count")
    all_bins = df.sparkSession.range(0 if bounds.min is None else bins, numPartitions=1)
    return (
        stack([binned, all_bins.toDF("bin")])
        .groupBy(F.col("bin").cast("int").alias("bin"))
        .agg(total("count").alias("count"))
        .select(
            "bin",
            (start + F.col("bin") * span / bins).alias("bin_start"),
            (start + (F.col("bin") + 1) * span / bins).alias("bin_end"),
            "count",
        )
    )


def _exact_bin_index(value: Column, bounds: Row, bins: int) -> Column:
    """Bin an integer using decimal arithmetic to avoid overflow and rounding at bin edges."""
    low, high = (F.lit(bound).cast("decimal(20, 0)") for bound in bounds)
    return F.call_function("div", (value - low) * bins, high - low)


def _quartiles(df: DataFrame, column: str, weight: str | None = None) -> list[Column]:
    """Return the exact quartiles as literals, which Spark can push down into a second scan."""
    summary = column_summary(df, column, weight=weight)
    return [F.lit(summary[name]).cast("double") for name in QUARTILES]


def box_stats(
    df: DataFrame, column: str, whis: float = IQR_MULTIPLIER, weight: str | None = None
) -> DataFrame:
    """Return a single row with the exact quartiles, the whiskers and ``n_outliers``.

    Each whisker ends at the most extreme value within ``whis`` IQRs of the box, never inside it.
    The input is scanned once to compute value counts.
    """
    if weight is None:
        (df,), weight = tally(df, [[column]]), ROW_COUNT_COLUMN
    q1, median, q3 = _quartiles(df, column, weight)
    low, high = fences(q1, q3, whis)
    value = nan_to_null(df, column)
    return df.agg(
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        F.least(F.min(F.when(value >= low, value)), q1).alias("whisker_low"),
        F.greatest(F.max(F.when(value <= high, value)), q3).alias("whisker_high"),
        total(F.when(~value.between(low, high), F.col(weight))).alias("n_outliers"),
    )


def outlier_side(value: Column, low: Column, high: Column) -> Column:
    """Label a value ``low`` or ``high`` if it is strictly outside that fence, otherwise null."""
    return F.when(value < low, "low").when(value > high, "high")


def box_outliers(df: DataFrame, column: str, whis: float = IQR_MULTIPLIER) -> DataFrame:
    """Return the rows outside the whiskers, labelled ``low`` or ``high`` in ``side``."""
    q1, _, q3 = _quartiles(df, column)
    low, high = fences(q1, q3, whis)
    value = nan_to_null(df, column)
    return df.filter(~value.between(low, high)).withColumn(
        "side", outlier_side(value, low, high)
    )
