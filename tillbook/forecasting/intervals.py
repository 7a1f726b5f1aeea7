"""Empirical prediction intervals for sales, based on each store's comparable days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analysis.store_days import drop_null_keys
from tillbook.functions.dates import weekday_no
from tillbook.functions.missing import all_not_null
from tillbook.functions.retail import is_closed, is_trading_day
from tillbook.operators.joins import lookup
from tillbook.operators.profile import column_range
from tillbook.operators.quantiles import summarise
from tillbook.operators.reshape import stack
from tillbook.operators.skew import hot_key_condition, spread
from tillbook.schemas import STORE_DAY
from tillbook.sources.scratch import materialize

INTERVAL_QUANTILES = {"low": 0.1, "middle": 0.5, "high": 0.9}


def compute_empirical_intervals(
    history: DataFrame, horizon: DataFrame, lookback: int = 364
) -> DataFrame:
    """Compute exact ``INTERVAL_QUANTILES`` of sales over each horizon row's ``n_comparable`` days.

    Comparable days are the store's open days with the same weekday and promotion status in the
    preceding ``lookback`` days, so a history row matches at most ``lookback / 7`` planned dates.
    """
    join_keys = ["store_id", "weekday", "promo"]
    weekday = weekday_no("date").alias("weekday")
    horizon_rows = drop_null_keys(horizon).select(*STORE_DAY, "open", "promo", weekday)
    start_date, end_date = column_range(horizon_rows, "date").first()
    start_lit, end_lit = (F.lit(day).cast("date") for day in (start_date, end_date))
    history_rows = (
        drop_null_keys(history)
        .filter(is_trading_day() & all_not_null("promo"))
        .filter(F.col("date").between(F.date_sub(start_lit, lookback), end_lit))
        .select("store_id", weekday, "promo", F.col("date").alias("seen"), "sales")
    )
    interval_keys = [*join_keys, "date"]

    def aggregate_forecast_dates(df: DataFrame) -> DataFrame:
        return df.groupBy(join_keys).agg(F.collect_set("date").alias("dates"))

    def compute_quantiles(joined: DataFrame, split: bool) -> DataFrame:
        exploded = joined.select(
            *join_keys, "seen", "sales", F.explode("dates").alias("date")
        )
        comparable = exploded.filter(F.datediff("date", "seen").between(1, lookback))
        return summarise(
            comparable, interval_keys, "sales", INTERVAL_QUANTILES, split=split
        ).select(*interval_keys, "count", *INTERVAL_QUANTILES)

    # Non-skewed keys are shuffled once, before rows are exploded by forecast date. Tasks sort the
    # exploded rows, so their count determines the number of partitions on both sides of the join.
    max_fanout = (
        min((end_date - start_date).days, lookback) // 7 + 1 if start_date else 0
    )
    is_hot_key = hot_key_condition(history_rows, join_keys)
    n_exploded_rows = history_rows.count() * max_fanout
    regular_history, regular_horizon = (
        spread(df.filter(~is_hot_key), join_keys, n_exploded_rows)
        for df in (history_rows, horizon_rows)
    )
    regular_matches = regular_history.join(
        aggregate_forecast_dates(regular_horizon).hint("merge"), join_keys
    )
    hot_key_matches = lookup(
        history_rows.filter(is_hot_key),
        aggregate_forecast_dates(horizon_rows.filter(is_hot_key)),
        join_keys,
        "inner",
    )
    intervals = stack(
        [
            compute_quantiles(regular_matches, split=False),
            compute_quantiles(hot_key_matches, split=True),
        ]
    )
    return lookup(horizon_rows, materialize(intervals, "ranges"), interval_keys).select(
        *STORE_DAY,
        F.coalesce("count", F.lit(0)).alias("n_comparable"),
        *(
            F.when(is_closed(), 0.0).otherwise(F.col(name)).alias(name)
            for name in INTERVAL_QUANTILES
        ),
    )
