"""Exponential smoothing with a level and additive weekday seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analysis.store_days import compute_open_day_means, planned_days
from tillbook.functions.dates import WEEKDAYS, weekday_no
from tillbook.functions.stats import clamp_non_negative
from tillbook.schemas import STORE_DAY

LEVEL_GAIN = 0.05
WEEKDAY_GAIN = 0.1


def fit_smoothing_state(
    series: Column, level_gain: Column | float, weekday_gain: Column | float
) -> Column:
    """Fit the smoothing state to a non-empty, date-ordered array of ``weekday`` and ``sales``.

    Returns an eight-element array: the final level at index 0 and the weekday terms at 1 to 7.
    """
    weekdays = range(1, len(WEEKDAYS) + 1)

    def update_state(state: Column, observation: Column) -> Column:
        weekday = observation["weekday"]
        error = observation["sales"] - state[0] - state[weekday]
        seasonal = (
            F.when(weekday == index, state[index] + error * weekday_gain).otherwise(
                state[index]
            )
            for index in weekdays
        )
        return F.array(state[0] + error * level_gain, *seasonal)

    return F.aggregate(
        series,
        F.array(series[0]["sales"], *(F.lit(0.0) for _ in weekdays)),
        update_state,
    )


def forecast_from_state(state: Column, date: Column) -> Column:
    """Return the forecast for ``date`` from a state produced by ``fit_smoothing_state``."""
    return state[0] + state[weekday_no(date)]


def smoothing_forecast(
    history: DataFrame,
    horizon: DataFrame,
    level_gain: float = LEVEL_GAIN,
    weekday_gain: float = WEEKDAY_GAIN,
) -> DataFrame:
    """Return the exponential smoothing ``forecast`` for each planned store-day.

    Stores with no trading history get null forecasts on open days. Each store's series is
    collected into a single array with one value per day, so the date range bounds its size.
    """
    observation = F.struct("date", weekday_no("date").alias("weekday"), "sales")
    series = F.sort_array(F.collect_list(observation))
    state = fit_smoothing_state(F.col("series"), level_gain, weekday_gain)
    store_states = (
        compute_open_day_means(history)
        .groupBy("store_id")
        .agg(series.alias("series"))
        .select("store_id", state.alias("state"))
    )
    expected = clamp_non_negative(forecast_from_state(F.col("state"), F.col("date")))
    forecast = F.when(F.col("closed"), 0.0).otherwise(expected)
    forecast_days = planned_days(horizon).join(store_states, "store_id", "left")
    return forecast_days.select(*STORE_DAY, forecast.alias("forecast"))
