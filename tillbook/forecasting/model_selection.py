"""Per-store model selection among exponential smoothing and seasonal autoregressive models.

Each candidate is scored on a holdout of the store's last six weeks, or the last third of a shorter
history. The candidate with the lowest mean absolute error is refitted on the full series. Its
errors in earlier periods, which were not scored during selection, calibrate the prediction
intervals, which widen with lead time according to the model. Sales are adjusted to remove the
store's promotion lift before any model is fitted.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillbook.analysis.store_days import compute_open_day_means, planned_days
from tillbook.forecasting import HORIZON_DAYS
from tillbook.forecasting.candidates import Autoregression, Smoothing
from tillbook.forecasting.smoothing import LEVEL_GAIN, WEEKDAY_GAIN
from tillbook.functions.stats import clamp_non_negative

Model = Smoothing | Autoregression

# Ties are resolved in favour of the earlier candidate.
CANDIDATE_MODELS = (
    Smoothing(LEVEL_GAIN, WEEKDAY_GAIN),
    Smoothing(0.02, 0.05),
    Smoothing(0.1, 0.05),
    Smoothing(0.25, 0.05),
    Autoregression((7,)),
    Autoregression((1, 7)),
    Autoregression((1, 2, 7, 14)),
    Autoregression((1, 2, 3, 4, 5, 6, 7, 14, 21, 28)),
)
# Z-scores of the central prediction intervals, keyed by coverage percentage.
INTERVAL_Z_SCORES = {80: 1.2816, 95: 1.9600}
# Number of periods before the holdout used to measure the selected model's errors.
CALIBRATION_PERIODS = 3

_FORECAST_RESULT_SCHEMA = (
    "model string, holdout_mae double, expected array<double>, spread array<double>"
)


class Series(NamedTuple):
    """Day numbers, promotion flags and sales for a store's open days, in date order."""

    days: np.ndarray
    promo: np.ndarray
    sales: np.ndarray

    def split(self, holdout_days: int) -> tuple["Series", "Series"]:
        """Split chronologically into train and test series. Requires at least two observations."""
        n_recent = np.count_nonzero(self.days[-1] - self.days < holdout_days)
        split_index = len(self.days) - max(1, min(n_recent, len(self.days) // 3))
        return Series(*(field[:split_index] for field in self)), Series(
            *(field[split_index:] for field in self)
        )

    def promo_lift(self) -> float:
        """Return the ratio of promotion to non-promotion sales, over weekdays that have both."""
        group_ids = 7 * self.promo + self.days % 7
        means = np.bincount(group_ids, self.sales, 14) / np.maximum(
            np.bincount(group_ids, minlength=14), 1
        )
        base_means, promo_means = means.reshape(2, 7)
        has_both = (promo_means > 0) & (base_means > 0)
        return (
            promo_means[has_both].sum() / base_means[has_both].sum()
            if has_both.any()
            else 1.0
        )


def _predict(
    model: Model, train: Series, forecast_days: np.ndarray, promo: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected sales on ``forecast_days`` and their relative standard errors."""
    lift = train.promo_lift()
    base_forecast, variance_factors = model.forecast(
        train.days, train.sales / lift**train.promo, forecast_days
    )
    return (
        np.maximum(base_forecast * lift**promo, 0.0),
        np.sqrt(variance_factors) * lift**promo,
    )


def _compute_test_errors(
    model: Model, train: Series, test: Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return absolute test errors, both raw and scaled to a one-step-ahead, non-promotion day."""
    expected, scale = _predict(model, train, test.days, test.promo)
    return np.abs(test.sales - expected), np.abs(test.sales - expected) / scale


def forecast_store(
    series: Series, forecast_days: np.ndarray, promo: np.ndarray, holdout_days: int
) -> tuple:
    """Return the best model's name, holdout MAE, daily forecasts and their standard errors."""
    if len(series.days) < 2:
        return (
            str(CANDIDATE_MODELS[0]),
            None,
            _predict(CANDIDATE_MODELS[0], series, forecast_days, promo)[0],
            None,
        )
    train, test = series.split(holdout_days)
    holdout_errors = {
        model: _compute_test_errors(model, train, test) for model in CANDIDATE_MODELS
    }
    best_model = min(
        CANDIDATE_MODELS, key=lambda model: holdout_errors[model][0].mean()
    )
    calibration_errors = []
    while len(calibration_errors) < CALIBRATION_PERIODS and len(train.days) > 1:
        train, test = train.split(holdout_days)
        calibration_errors.append(_compute_test_errors(best_model, train, test)[1])
    # Estimate the standard error from the MAE so that a single outlier does not dominate it.
    standard_error = (
        math.sqrt(math.pi / 2)
        * np.concatenate(calibration_errors or [holdout_errors[best_model][1]]).mean()
    )
    expected, scale = _predict(best_model, series, forecast_days, promo)
    return (
        str(best_model),
        holdout_errors[best_model][0].mean(),
        expected,
        standard_error * scale,
    )


def select_and_forecast(
    history: DataFrame, horizon: DataFrame, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the best ``model``, ``holdout_mae``, forecast and intervals per planned store-day.

    Stores with no trading history get a null model and null forecasts on open days. Stores with
    a single open day are forecast with that day's sales and get a null error and null bounds.
    """
    result_type = to_arrow_type(DataType.fromDDL(_FORECAST_RESULT_SCHEMA))

    def build_store_series(
        store_days: DataFrame, output_col: str, value_col: str
    ) -> DataFrame:
        day_struct = F.struct(F.unix_date("date").alias("day"), "promo", value_col)
        return store_days.groupBy("store_id").agg(
            F.sort_array(F.collect_list(day_struct)).alias(output_col)
        )

    def fit_and_forecast(
        store_history: pa.ListScalar, store_horizon: pa.ListScalar
    ) -> tuple | None:
        if not store_history.is_valid:
            return None
        series = Series(*(field.to_numpy() for field in store_history.values.flatten()))
        forecast_days, promo = (
            store_horizon.values.field(name).to_numpy() for name in ("day", "promo")
        )
        return forecast_store(series, forecast_days, promo, holdout_days)

    @F.arrow_udf(_FORECAST_RESULT_SCHEMA)
    def forecast_udf(histories: pa.Array, horizons: pa.Array) -> pa.Array:
        return pa.array(map(fit_and_forecast, histories, horizons), result_type)

    def forecast_quantile(z_score: float) -> Column:
        expected, standard_error = (
            F.get(name, F.col("place")) for name in ("expected", "spread")
        )
        quantile = (
            clamp_non_negative(expected + z_score * standard_error)
            if z_score
            else expected
        )
        return F.when(F.col("planned.closed"), 0.0).otherwise(quantile)

    bounds = (
        forecast_quantile(sign * z_score).alias(f"{side}_{coverage}")
        for coverage, z_score in INTERVAL_Z_SCORES.items()
        for side, sign in (("low", -1), ("high", 1))
    )
    return (
        build_store_series(planned_days(horizon), "plan", "closed")
        .join(
            build_store_series(compute_open_day_means(history), "past", "sales"),
            "store_id",
            "left",
        )
        .select("store_id", "plan", forecast_udf("past", "plan").alias("outcome"))
        .select("store_id", "outcome.*", F.posexplode("plan").alias("place", "planned"))
        .select(
            "store_id",
            F.date_from_unix_date("planned.day").alias("date"),
            "model",
            "holdout_mae",
            forecast_quantile(0).alias("forecast"),
            *bounds,
        )
    )
