"""Per-store ridge regression on weekday, planned events and a linear trend.

All features except the trend are binary indicators. Spark can therefore reduce any number of rows
to sufficient statistics for at most 56 feature combinations per store, which are cheap to solve.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analysis.store_days import drop_null_keys
from tillbook.functions.dates import WEEKDAYS, weekday_no
from tillbook.functions.retail import is_closed, planned_event_flags, is_trading_day
from tillbook.functions.stats import clamp_non_negative
from tillbook.operators.joins import lookup
from tillbook.schemas import STORE_DAY
from tillbook.sources.scratch import materialize

RIDGE_PENALTY = 1.0


def _with_features(df: DataFrame) -> DataFrame:
    calendar_features = {
        "weekday": weekday_no("date"),
        "years": F.unix_date("date") / 365,
    }
    return drop_null_keys(df).withColumns(
        {**planned_event_flags(), **calendar_features}
    )


def _feature_columns() -> list[Column]:
    """Return the feature columns in coefficient order, with the trend last."""
    weekday_flags = (
        F.col("weekday") == weekday for weekday in range(1, len(WEEKDAYS) + 1)
    )
    indicators = [*weekday_flags, *map(F.col, planned_event_flags())]
    return [*(indicator.cast("double") for indicator in indicators), F.col("years")]


def fit_store_regressions(
    history: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit ``coefficients`` per store with trading history. The unpenalised intercept comes last."""

    @F.pandas_udf("array<double>")
    def solve_ridge_udf(store_stats: pd.Series) -> pd.Series:
        return store_stats.map(lambda rows: _solve_ridge(np.stack(rows), penalty))

    group_stats = (
        _with_features(history.where(is_trading_day()))
        .groupBy("store_id", "weekday", *planned_event_flags())
        .agg(
            F.count("*").cast("double").alias("n"),
            F.avg("sales").alias("sales"),
            F.avg("years").alias("years"),
            F.var_pop("years").alias("variance"),
            F.covar_pop("years", "sales").alias("covariance"),
        )
    )
    stats_array = F.array("n", "sales", "variance", "covariance", *_feature_columns())
    return (
        group_stats.groupBy("store_id")
        .agg(F.collect_list(stats_array).alias("cells"))
        .select("store_id", solve_ridge_udf("cells").alias("coefficients"))
    )


def _solve_ridge(group_stats: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the centred normal equations. The trend is the only feature that varies in a group."""
    (n, sales, variance, covariance), features = (
        group_stats[:, :4].T,
        group_stats[:, 4:],
    )
    mean_features = n @ features / n.sum()
    mean_sales = n @ sales / n.sum()
    centred = features - mean_features
    gram = (centred.T * n) @ centred + penalty * np.eye(features.shape[1])
    rhs = (centred.T * n) @ (sales - mean_sales)
    gram[-1, -1] += n @ variance
    rhs[-1] += n @ covariance
    slopes = np.linalg.solve(gram, rhs)
    return np.append(slopes, mean_sales - mean_features @ slopes)


def forecast_with_regression(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Return a ``forecast`` per horizon row, null on open days if the store has never traded."""
    models = materialize(fit_store_regressions(history), "store-regressions")
    indexed_features = enumerate([*_feature_columns(), F.lit(1.0)])
    prediction = sum(
        F.col("coefficients")[index] * feature for index, feature in indexed_features
    )
    forecast = F.when(is_closed(), 0.0).otherwise(clamp_non_negative(prediction))
    forecast_days = lookup(
        _with_features(horizon.drop("customers")), models, ["store_id"]
    )
    return forecast_days.select(*STORE_DAY, forecast.alias("forecast"))
