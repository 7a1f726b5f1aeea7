"""Naive and mean baseline forecasts and their backtest. Any model should outperform these."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analysis.store_days import (
    drop_null_keys,
    compute_open_day_means,
    planned_days,
)
from tillbook.forecasting import HORIZON_DAYS
from tillbook.functions.dates import weekday_no
from tillbook.functions.missing import all_not_null
from tillbook.functions.retail import is_closed, is_trading_day
from tillbook.functions.stats import ratio
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import stack
from tillbook.schemas import STORE_CODES, STORE_DAY
from tillbook.sources.scratch import materialize

BASELINE_METHODS = ("mean", "weekday_mean", "seasonal_naive")

_RECENT_DAYS = 14


def seasonal_naive(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Forecast each planned store-day with the sales of the last open day on the same weekday.

    That day is returned as ``source_date``. It nearly always falls in the last weeks before the
    horizon, so those weeks are averaged first. Older rows are read only for the stores and
    weekdays that remain unmatched.
    """
    horizon_start = horizon.agg(F.percentile_approx("date", 0.01)).first()[0]
    is_recent = F.col("date") >= F.date_sub(
        F.lit(horizon_start).cast("date"), _RECENT_DAYS
    )
    weekday = weekday_no("date").alias("weekday")
    observation = F.struct("date", "sales").alias("seen")
    series_keys = ["store_id", "weekday"]
    closed = F.col("closed")

    recent_sales = compute_open_day_means(history.filter(is_recent)).select(
        *STORE_DAY, weekday, observation
    )
    horizon_rows = planned_days(horizon).select(*STORE_DAY, weekday, closed)
    series_window = Window.partitionBy(series_keys).orderBy(F.unix_date("date"))
    preceding_window = series_window.rangeBetween(Window.unboundedPreceding, -1)
    last_observation = F.last("seen", ignorenulls=True).over(preceding_window)
    forward_filled = (
        stack([recent_sales, horizon_rows])
        .withColumn("source", last_observation)
        .filter(closed.isNotNull())
    )
    forecast_days = materialize(forward_filled.drop("seen"), "planned-days")

    unmatched_keys = (
        forecast_days.filter(~closed & F.col("source").isNull())
        .select(series_keys)
        .distinct()
    )
    older_history = history.filter(~is_recent & is_trading_day()).select("*", weekday)
    fallback_history = lookup(
        older_history,
        materialize(unmatched_keys, "unsourced"),
        series_keys,
        "left_semi",
    )
    fallback_sales = (
        compute_open_day_means(fallback_history)
        .groupBy("store_id", weekday)
        .agg(F.max(observation).alias("older"))
    )
    source = F.coalesce("source", "older")
    return forecast_days.join(fallback_sales, series_keys, "left").select(
        *STORE_DAY,
        F.when(closed, 0.0).otherwise(source["sales"]).alias("forecast"),
        F.when(~closed, source["date"]).alias("source_date"),
    )


def backtest(
    history: DataFrame, folds: int = 3, fold_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute error metrics per fold and baseline method over the ``fold_days`` after each cutoff.

    Fold 1 is the most recent. Only days that all methods can predict are scored.
    """
    last_date = (
        drop_null_keys(history).filter(is_trading_day()).agg(F.max("date")).first()[0]
    )
    end_date = F.lit(last_date).cast("date")
    # Rows before the oldest fold go into an extra fold that is used only for training.
    fold = F.least(
        F.floor(F.datediff(end_date, "date") / fold_days) + 1, F.lit(folds + 1)
    ).cast("int")
    fold_stats = (
        compute_open_day_means(history)
        .withColumns({"fold": fold, "weekday": weekday_no("date")})
        .repartition("store_id")
        .groupBy("store_id", "weekday", "fold")
        .agg(
            F.sum("sales").alias("total"),
            F.count("*").alias("n"),
            F.max_by("sales", "date").alias("latest"),
            F.collect_list(F.when(F.col("fold") <= folds, F.col("sales"))).alias(
                "actuals"
            ),
        )
    )
    train_window = Window.orderBy(F.desc("fold")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    store_window = train_window.partitionBy("store_id")
    weekday_window = train_window.partitionBy("store_id", "weekday")
    predictions = {
        "mean": F.sum("total").over(store_window) / F.sum("n").over(store_window),
        "weekday_mean": F.sum("total").over(weekday_window)
        / F.sum("n").over(weekday_window),
        "seasonal_naive": F.last("latest").over(weekday_window),
    }
    abs_error = F.abs(F.col("actual") - F.col("prediction"))
    return (
        fold_stats.withColumns(predictions)
        .filter(all_not_null(*BASELINE_METHODS))
        .withColumn("actual", F.explode("actuals"))
        .unpivot(["fold", "actual"], list(BASELINE_METHODS), "method", "prediction")
        .groupBy(
            "fold",
            "method",
            F.date_sub(end_date, F.col("fold") * fold_days).alias("cutoff"),
        )
        .agg(
            F.count("*").alias("n_days"),
            F.avg(abs_error).alias("mae"),
            F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
            ratio(F.sum(abs_error), F.sum(F.abs("actual"))).alias("wape"),
        )
    )


def new_store_forecast(
    history: DataFrame, horizon: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return a ``forecast`` and its ``basis`` for each horizon row of a store with no trading days.

    Uses the mean sales of stores in the same segment (type and assortment) for that weekday and
    promotion status, falling back to the chain-wide weekday mean. A store listed in multiple
    segments is assigned the one that sorts first.
    """
    sales_totals = materialize(
        drop_null_keys(history)
        .filter(is_trading_day())
        .groupBy("store_id", weekday_no("date").alias("weekday"), "promo")
        .agg(
            F.sum(F.col("sales").cast("double")).alias("total"), F.count("*").alias("n")
        ),
        "weekday-sales",
    )
    segments = materialize(
        stores.filter(all_not_null("store_id", *STORE_CODES))
        .groupBy("store_id")
        .agg(F.min(F.struct(*STORE_CODES)).alias("segment")),
        "segments",
    )
    mean_sales = F.sum("total") / F.sum("n")
    segment_keys = ["segment", "weekday", "promo"]
    segment_means = (
        sales_totals.filter(all_not_null("promo"))
        .join(segments, "store_id")
        .groupBy(segment_keys)
        .agg(mean_sales.alias("segment_mean"))
    )
    chain_means = sales_totals.groupBy("weekday").agg(mean_sales.alias("chain_mean"))

    forecast_days = drop_null_keys(horizon).select(
        *STORE_DAY, "open", "promo", weekday_no("date").alias("weekday")
    )
    established_stores = materialize(
        sales_totals.select("store_id").distinct(), "established-stores"
    )
    forecast_days = lookup(forecast_days, established_stores, ["store_id"], "left_anti")
    forecast_days = lookup(
        materialize(forecast_days, "new-store-days"), segments, ["store_id"]
    )
    forecast_days = lookup(
        forecast_days, materialize(segment_means, "segment-sales"), segment_keys
    )
    forecast = F.when(is_closed(), 0.0).otherwise(
        F.coalesce("segment_mean", "chain_mean")
    )
    basis = (
        F.when(is_closed(), "closed")
        .when(all_not_null("segment_mean"), "segment")
        .otherwise("chain")
    )
    # Safe to broadcast: the chain means have one row per weekday.
    return forecast_days.join(F.broadcast(chain_means), "weekday", "left").select(
        *STORE_DAY, forecast.alias("forecast"), basis.alias("basis")
    )
