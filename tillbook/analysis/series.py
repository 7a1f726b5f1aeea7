"""Time series analysis of each store's sales history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analysis.store_days import (
    compute_daily_means,
    drop_null_keys,
    compute_open_day_means,
    store_date_window,
)
from tillbook.functions.dates import date_spine, iso_year, week_start, weekday_no
from tillbook.functions.day_blocks import (
    day_block_index,
    day_bitmap_agg,
    bitmap_difference,
)
from tillbook.functions.labels import make_struct
from tillbook.functions.retail import is_closed, is_open, is_trading_day
from tillbook.functions.stats import pearson, ratio, total, is_non_constant
from tillbook.operators.continuity import consecutive_day_runs
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import stack
from tillbook.operators.skew import hot_key_condition
from tillbook.schemas import MEASURES, STORE_DAY
from tillbook.sources.scratch import materialize

# Lags in days: one day, then 1, 2, 4 and 52 weeks.
LAGS = (1, 7, 14, 28, 364)


def fill_missing_dates(history: DataFrame) -> DataFrame:
    """Return one row per store and day in its date range, forward-filling sales by weekday."""
    observed = (
        drop_null_keys(history)
        .groupBy(*STORE_DAY)
        .agg(F.count("*").alias("n_rows"), F.avg("sales").alias("observed"))
    )
    gap_end = F.date_sub(F.lead("date").over(store_date_window()), 1)
    is_observed_date = F.col("day") == F.col("date")
    all_days = (
        observed.withColumn("until", F.coalesce(gap_end, "date"))
        .withColumn("day", F.explode(date_spine("date", "until")))
        .select(
            "store_id",
            F.col("day").alias("date"),
            F.when(is_observed_date, F.col("n_rows")).otherwise(0).alias("n_rows"),
            F.when(is_observed_date, F.col("observed")).alias("observed"),
        )
    )
    weekday_window = Window.partitionBy("store_id", weekday_no("date")).orderBy("date")
    status = (
        F.when(F.col("observed").isNotNull(), "observed")
        .when(F.col("sales").isNotNull(), "filled")
        .otherwise("unknown")
    )
    filled = all_days.withColumn(
        "sales", F.last("observed", ignorenulls=True).over(weekday_window)
    )
    return filled.withColumn("status", status).drop("observed")


def closure_spells(
    history: DataFrame, min_days: int = 7, margin_days: int = 14
) -> DataFrame:
    """Find closures of at least ``min_days`` consecutive days, with mean sales before and after.

    Each mean covers ``margin_days`` days. A day counts as closed if at least one row marks the
    store as closed and none marks it as open.
    """
    closed_bitmap = bitmap_difference(
        day_bitmap_agg("date", is_closed()), day_bitmap_agg("date", is_open())
    )
    blocks = (
        drop_null_keys(history)
        .groupBy("store_id", day_block_index("date").alias("block"))
        .agg(closed_bitmap.alias("days"))
    )
    closures = materialize(
        consecutive_day_runs(blocks, "store_id").filter(F.col("n_days") >= min_days),
        "spells",
    )

    dates_before = date_spine(
        F.date_sub("start_date", margin_days), F.date_sub("start_date", 1)
    )
    dates_after = date_spine(
        F.date_add("end_date", 1), F.date_add("end_date", margin_days)
    )
    closure_keys = ["store_id", "start_date"]
    margin_dates = closures.select(
        *closure_keys, F.explode(F.concat(dates_before, dates_after)).alias("date")
    )
    is_before_closure = F.col("date") < F.col("start_date")
    means = (
        lookup(
            history.filter(is_trading_day()).select(*STORE_DAY, "sales"),
            margin_dates,
            STORE_DAY,
            "inner",
        )
        .groupBy(closure_keys)
        .agg(
            F.avg(F.when(is_before_closure, F.col("sales"))).alias("sales_before"),
            F.avg(F.when(~is_before_closure, F.col("sales"))).alias("sales_after"),
        )
    )
    return closures.join(means, closure_keys, "left")


def compute_weekly_totals(history: DataFrame) -> DataFrame:
    """Compute totals and counts of reported, open and promotion days per store and ISO week."""
    weekday_bit = F.call_function("shiftleft", F.lit(1), weekday_no("date"))
    day_conditions = {
        "n_days": F.lit(True),
        "open_days": is_open(),
        "promo_days": F.col("promo") == 1,
    }
    day_counts = (
        F.bit_count(F.bit_or(F.when(condition, weekday_bit).otherwise(0))).alias(name)
        for name, condition in day_conditions.items()
    )
    return (
        drop_null_keys(history)
        .groupBy("store_id", week_start("date").alias("week_start"))
        .agg(*day_counts, *(total(measure).alias(measure) for measure in MEASURES))
        .select(
            "store_id",
            "week_start",
            iso_year("week_start").alias("iso_year"),
            F.weekofyear("week_start").alias("iso_week"),
            *day_conditions,
            *MEASURES,
        )
    )


def compute_autocorrelation(
    history: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute the autocorrelation of daily sales per store and lag, in calendar days.

    Rows are shuffled once, by store, and a window averages rows that share a date. Only hot keys
    (stores too large for one task) are pre-aggregated to daily means. They are detected by eager
    sampling and, if there are any, read in a separate scan.
    """
    valid_rows = drop_null_keys(history).filter(F.col("sales").isNotNull())
    is_hot_key = hot_key_condition(valid_rows, ["store_id"])
    subsets = compute_daily_means(valid_rows.filter(is_hot_key)), valid_rows.filter(
        ~is_hot_key
    )
    store_window = store_date_window()

    def lagged_mean(days: int) -> Column:
        return F.avg("sales").over(store_window.rangeBetween(-days, -days))

    lag_cols = {f"lag_{lag}": lagged_mean(lag) for lag in lags}
    is_first_of_day = F.row_number().over(store_window) == F.rank().over(store_window)
    correlations = (
        make_struct(
            lag_days=lag, n_pairs=F.count(name), r=pearson(F.col("mean"), F.col(name))
        )
        for lag, name in zip(lags, lag_cols)
    )
    return (
        stack(subset.select(*STORE_DAY, "sales") for subset in subsets)
        .withColumns(
            {"first_of_day": is_first_of_day, "mean": lagged_mean(0), **lag_cols}
        )
        .filter("first_of_day")
        .groupBy("store_id")
        .agg(F.array(*correlations).alias("results"))
        .select("store_id", F.inline("results"))
    )


def weekly_decomposition(history: DataFrame) -> DataFrame:
    """Compute the trend, weekday seasonal factor and seasonally adjusted sales per store-day.

    ``trend`` is the centred seven-day moving average.
    """
    centred_window = store_date_window().rangeBetween(-3, 3)
    trend = F.when(
        F.count("*").over(centred_window) == 7, F.avg("sales").over(centred_window)
    )
    weekday_window = Window.partitionBy("store_id", weekday_no("date"))
    return (
        compute_daily_means(history)
        .select(*STORE_DAY, "sales", trend.alias("trend"))
        .withColumn(
            "seasonal",
            F.avg(ratio(F.col("sales"), F.col("trend"))).over(weekday_window),
        )
        .withColumn("adjusted", ratio(F.col("sales"), F.col("seasonal")))
    )


def detect_level_shifts(history: DataFrame, min_segment_size: int = 28) -> DataFrame:
    """Find the change point in each store's open-day sales that minimises within-segment variance.

    Both segments must have at least ``min_segment_size`` values, and ties go to the earliest date.
    Stores with constant sales are excluded.
    """
    preceding_window = store_date_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = store_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = compute_open_day_means(history).select(
        *STORE_DAY,
        "sales",
        F.count("*").over(preceding_window).alias("n_before"),
        F.sum("sales").over(preceding_window).alias("sum_before"),
        (F.count("*").over(full_window) - F.count("*").over(preceding_window)).alias(
            "n_after"
        ),
        (
            F.sum("sales").over(full_window) - F.sum("sales").over(preceding_window)
        ).alias("sum_after"),
    )
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    # Minimising within-segment variance maximises between-segment variance. This form avoids
    # rounding error in the means, so equally good splits of integer values score the same.
    contrast = F.col("sum_before") * n_after - F.col("sum_after") * n_before
    candidate = make_struct(
        cost=-contrast * contrast / (n_before * n_after),
        shift_date=F.col("date"),
        n_before=n_before,
        n_after=n_after,
        mean_before=F.col("sum_before") / n_before,
        mean_after=F.col("sum_after") / n_after,
    )
    best_split = F.min(
        F.when(
            (n_before >= min_segment_size) & (n_after >= min_segment_size), candidate
        )
    )
    return (
        splits.groupBy("store_id")
        .agg(F.when(is_non_constant(F.col("sales")), best_split).alias("best"))
        .filter(F.col("best").isNotNull())
        .select("store_id", "best.*")
        .drop("cost")
    )
