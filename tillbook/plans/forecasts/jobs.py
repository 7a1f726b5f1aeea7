"""Jobs that forecast the horizon, from simple baselines to fitted models."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.forecasting import baselines, open_status
from tillbook.forecasting.global_model import train_test_and_forecast
from tillbook.forecasting.intervals import compute_empirical_intervals
from tillbook.forecasting.model_selection import select_and_forecast
from tillbook.forecasting.smoothing import smoothing_forecast
from tillbook.forecasting.store_regression import forecast_with_regression
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_history, read_inputs, read_panels


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each day using the store's latest open-day sales for the same weekday."""
    return baselines.seasonal_naive(*read_panels(spark, data_dir).values())


def forecast_backtest(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Backtest the naive methods on past horizons to establish a baseline error."""
    return baselines.backtest(read_history(spark, data_dir), folds)


def forecast_new_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cold-start stores from typical segment sales, falling back to chain-wide sales."""
    return baselines.new_store_forecast(*read_inputs(spark, data_dir).values())


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10th-90th percentile prediction intervals from each store's comparable days."""
    return compute_empirical_intervals(*read_panels(spark, data_dir).values())


def forecast_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from each store's smoothed level and weekday seasonality, to track gradual drift."""
    return smoothing_forecast(*read_panels(spark, data_dir).values())


def forecast_store_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with a per-store ridge regression on known future covariates."""
    return forecast_with_regression(*read_panels(spark, data_dir).values())


def forecast_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each store's best smoothing or autoregressive model and forecast with intervals."""
    return select_and_forecast(*read_panels(spark, data_dir).values())


def forecast_global_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save one model across all stores; return its holdout predictions and forecast."""
    target_dir = output_dir or new_scratch_path(spark, "global-model")
    return train_test_and_forecast(*read_inputs(spark, data_dir).values(), target_dir)


def predict_open_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the open probability for horizon rows with no status, and evaluate on the history."""
    return open_status.predict_open_status(*read_panels(spark, data_dir).values())
