"""Tests that check fitted models against reference solutions or by holdout accuracy."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, run_sql, sample_dir, tuples
from tillbook.analysis.store_days import compute_open_day_means
from tillbook.forecasting import HORIZON_DAYS
from tillbook.forecasting.baselines import seasonal_naive
from tillbook.forecasting.candidates import Autoregression
from tillbook.forecasting.global_model import GlobalModel, train_test_and_forecast
from tillbook.forecasting.model_selection import select_and_forecast
from tillbook.forecasting.open_status import predict_open_status
from tillbook.forecasting.smoothing import smoothing_forecast
from tillbook.plans.forecasts import jobs
from tillbook.schemas import HISTORY_SCHEMA, HORIZON_SCHEMA, STORE_DAY
from tillbook.sources.tables import read_history, read_inputs

PLANNED_DAYS_SQL = """
    SELECT store_id, date, bool_and(open IS NOT DISTINCT FROM 0) FROM future_days
    WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

OPEN_DAYS_SQL = """
    SELECT store_id, count(DISTINCT date), greatest(avg(sales), 0) FROM store_days
    WHERE open = 1 AND sales + day(date) IS NOT NULL GROUP BY ALL
"""

HOLDOUT_SALES_SQL = """
    WITH daily AS (
        SELECT store_id, date, avg(sales) AS sales, max(date) OVER () - date >= 42 AS earlier
        FROM store_days
        WHERE open = 1 AND store_id IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL
        GROUP BY store_id, date
    )
    SELECT store_id, date, sales, coalesce(
        avg(sales) FILTER (earlier) OVER (PARTITION BY store_id, isodow(date)),
        avg(sales) FILTER (earlier) OVER (PARTITION BY store_id)
    ) AS baseline
    FROM daily QUALIFY NOT earlier AND baseline IS NOT NULL
"""

HOLDOUT_STATUS_SQL = """
    WITH labels AS (
        SELECT store_id, date, max(open) AS label, max(date) OVER () - date >= 42 AS earlier
        FROM store_days WHERE open IN (0, 1) AND store_id IS NOT NULL AND date IS NOT NULL
        GROUP BY store_id, date
    )
    SELECT store_id, date, label,
        coalesce(avg(label) FILTER (earlier) OVER (PARTITION BY isodow(date)), 0.5)
    FROM labels QUALIFY NOT earlier
"""


def _make_feature_vector(day, promo, state_holiday, school_holiday):
    weekday_flags = [day.weekday() == weekday for weekday in range(7)]
    event_flags = [promo == 1, school_holiday == 1, state_holiday in ("a", "b", "c")]
    return np.array(
        [1, *weekday_flags, *event_flags, (day.toordinal() - 738_000) / 365],
        dtype=float,
    )


def test_store_regression_matches_least_squares_on_raw_rows(spark, any_dir):
    columns = "date, promo, state_holiday, school_holiday"
    keys_not_null = "store_id IS NOT NULL AND date IS NOT NULL"
    _, training_data = run_sql(
        any_dir,
        f"""SELECT store_id, list((sales, {columns})) FROM store_days
        WHERE {keys_not_null} AND open = 1 AND sales IS NOT NULL GROUP BY ALL""",
    )
    models = {}
    for store, rows in training_data:
        # Apply the ridge penalty by appending 11 rows, each shrinking one coefficient toward 0.
        design_matrix = np.vstack(
            [[_make_feature_vector(*row[1:]) for row in rows], np.eye(12)[1:]]
        )
        sales = [row[0] for row in rows] + [0] * 11
        models[store] = np.linalg.lstsq(design_matrix, sales, rcond=None)[0]

    def forecast(store, open_flag, *features):
        if open_flag == 0:
            return 0.0
        return (
            max(0.0, float(models[store] @ _make_feature_vector(*features)))
            if store in models
            else None
        )

    _, horizon_rows = run_sql(
        any_dir,
        f"SELECT store_id, open, {columns} FROM future_days WHERE {keys_not_null}",
    )
    expected = [(row[0], row[2], forecast(*row)) for row in horizon_rows]
    assert_rows_equal(jobs.forecast_store_regression(spark, any_dir), expected, 1e-7)


def _split_by_period(result):
    rows = tuples(result)
    periods = {
        name: {
            (store, day): rest for period, store, day, *rest in rows if period == name
        }
        for name in ("holdout", "future")
    }
    assert sum(map(len, periods.values())) == len(rows)
    return periods.values()


def _holdout_errors(holdout, data_dir, sql):
    """Check holdout keys and actuals against ``sql``, then return model and baseline errors."""
    _, expected = run_sql(data_dir, sql)
    assert_rows_equal(
        [(*key, actual) for key, (actual, _) in holdout.items()],
        [r[:3] for r in expected],
    )
    model_errors = [
        holdout[store, day][1] - actual for store, day, actual, _ in expected
    ]
    return np.array(model_errors), np.array(
        [baseline - actual for *_, actual, baseline in expected]
    )


def test_global_model_forecasts_every_horizon_day(spark, any_dir):
    holdout, future = _split_by_period(jobs.forecast_global_model(spark, any_dir))
    _holdout_errors(holdout, any_dir, HOLDOUT_SALES_SQL)
    _, horizon_rows = run_sql(any_dir, PLANNED_DAYS_SQL)
    assert future.keys() == {row[:2] for row in horizon_rows}
    assert all(
        future[store, day] == [None, 0] for store, day, closed in horizon_rows if closed
    )
    assert all(
        0 <= forecast < np.inf for _, forecast in [*holdout.values(), *future.values()]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_global_model_beats_weekday_baseline_and_can_be_reloaded(
    spark, tmp_path, scale
):
    data_dir = sample_dir(scale)
    holdout, future = _split_by_period(
        jobs.forecast_global_model(spark, data_dir, str(tmp_path))
    )
    model_errors, baseline_errors = _holdout_errors(
        holdout, data_dir, HOLDOUT_SALES_SQL
    )
    assert np.abs(model_errors).sum() <= 0.75 * np.abs(baseline_errors).sum()

    _, horizon, stores = read_inputs(spark, data_dir).values()
    forecast_df = GlobalModel.load(spark, str(tmp_path)).forecast(horizon, stores)
    assert_rows_equal(
        forecast_df, [(*key, forecast) for key, (_, forecast) in future.items()]
    )


def test_open_status_predicts_probability_for_every_missing_status(spark, any_dir):
    holdout, future = _split_by_period(jobs.predict_open_status(spark, any_dir))
    _holdout_errors(holdout, any_dir, HOLDOUT_STATUS_SQL)
    _, missing_status_rows = run_sql(
        any_dir, f"{PLANNED_DAYS_SQL} HAVING count(open) < count(*)"
    )
    assert future.keys() == {row[:2] for row in missing_status_rows}
    assert all(actual is None for actual, _ in future.values())
    assert all(
        0 <= probability <= 1
        for _, probability in [*holdout.values(), *future.values()]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_open_status_beats_chain_wide_weekday_baseline(spark, scale):
    holdout, _ = _split_by_period(jobs.predict_open_status(spark, sample_dir(scale)))
    model_errors, baseline_errors = _holdout_errors(
        holdout, sample_dir(scale), HOLDOUT_STATUS_SQL
    )
    assert (model_errors**2).sum() <= 0.3 * (baseline_errors**2).sum()


def _in_holdout_period(history):
    max_date = (
        history.where("open = 1 AND sales IS NOT NULL").agg(F.max("date")).first()[0]
    )
    return F.col("date") > max_date - timedelta(HORIZON_DAYS)


def test_holdout_predictions_have_no_target_leakage(spark, tmp_path):
    history, horizon, stores = read_inputs(spark, sample_dir("sf0.001")).values()
    is_holdout = _in_holdout_period(history)

    def perturb_holdout(column, value):
        return history.withColumn(
            column, F.when(is_holdout, value).otherwise(F.col(column))
        )

    def get_predictions(result):
        return tuples(result.where("period = 'holdout'").drop("actual"))

    for perturbed_df, predict in (
        (
            perturb_holdout("open", 1 - F.col("open")),
            lambda df: predict_open_status(df, horizon),
        ),
        (
            perturb_holdout("sales", F.col("sales") * 3),
            lambda df: train_test_and_forecast(df, horizon, stores, str(tmp_path)),
        ),
    ):
        assert_rows_equal(
            get_predictions(predict(perturbed_df)), get_predictions(predict(history))
        )


def test_model_selection_returns_nested_intervals_for_every_horizon_day(spark, any_dir):
    forecasts = {
        row[:2]: row for row in jobs.forecast_model_selection(spark, any_dir).collect()
    }
    _, horizon_rows = run_sql(any_dir, PLANNED_DAYS_SQL)
    open_day_stats = {
        store: stats for store, *stats in run_sql(any_dir, OPEN_DAYS_SQL)[1]
    }
    assert len(forecasts) == len(horizon_rows)
    for store, day, closed in horizon_rows:
        row = forecasts[store, day]
        quantiles = [row.low_95, row.low_80, row.forecast, row.high_80, row.high_95]
        assert (row.model is not None) == (store in open_day_stats)
        if closed or row.model is None:
            assert quantiles == [0 if closed else None] * 5
        elif open_day_stats[store][0] == 1:
            assert quantiles == [
                None,
                None,
                pytest.approx(open_day_stats[store][1]),
                None,
                None,
            ]
        else:
            assert (
                quantiles == sorted(quantiles)
                and quantiles[0] >= 0
                and quantiles[-1] < np.inf
            )


def test_model_selection_beats_baselines_with_calibrated_intervals(spark):
    history = read_history(spark, sample_dir("sf0.01"))
    is_holdout = _in_holdout_period(history)
    train_df = history.where(~is_holdout)
    horizon_df = history.where(is_holdout).drop("sales")
    actual = (
        compute_open_day_means(history.where(is_holdout))
        .select(*STORE_DAY, "sales")
        .toPandas()
    )

    def backtest(forecaster):
        return pd.merge(actual, forecaster(train_df, horizon_df).toPandas()).dropna(
            subset="forecast"
        )

    def compute_mae(predictions):
        return (predictions.sales - predictions.forecast).abs().mean()

    selected = backtest(select_and_forecast)
    assert compute_mae(selected) < 0.8 * compute_mae(backtest(smoothing_forecast))
    assert compute_mae(selected) < 0.8 * compute_mae(backtest(seasonal_naive))
    assert set(selected.model.str.split("[").str[0]) == {"smoothing", "autoregression"}
    for coverage in (80, 95):
        in_interval = selected.sales.between(
            selected[f"low_{coverage}"], selected[f"high_{coverage}"]
        )
        assert in_interval.mean() == pytest.approx(coverage / 100, abs=0.07)
        week = (
            pd.to_datetime(selected.date) - pd.Timestamp(selected.date.min())
        ).dt.days // 7
        for week_index in (0, 5):
            assert in_interval[week == week_index].mean() == pytest.approx(
                coverage / 100, abs=0.08
            )


def test_model_selection_handles_short_histories_and_intervals_widen_with_lead_time(
    spark,
):
    def day(offset):
        return date(2024, 1, 1) + timedelta(offset)

    series = {
        f"{n} days": [1_000 + 100 * (i % 7) for i in range(n)] for n in (1, 15, 69, 70)
    }
    series["wandering"] = (
        9_000 + np.random.default_rng(0).integers(-99, 100, 70).cumsum()
    )
    history_rows = [
        (s, day(i), x, 1, 1, 0, "0", 0) for s in series for i, x in enumerate(series[s])
    ]
    horizon_rows = [
        (store, day(i), None, 1, 0, "0", 0) for store in series for i in (76, 111)
    ]
    result = select_and_forecast(
        make_df(spark, history_rows, HISTORY_SCHEMA),
        make_df(spark, horizon_rows, HORIZON_SCHEMA),
    )
    forecasts = {row[:2]: row for row in result.collect()}

    for store in ("15 days", "69 days", "70 days"):
        assert forecasts[store, day(76)].forecast == pytest.approx(1_600)
    assert forecasts["1 days", day(76)][3:] == (None, 1_000, None, None, None, None)
    near_width, far_width = (
        row.high_95 - row.low_95
        for row in (forecasts["wandering", day(i)] for i in (76, 111))
    )
    assert far_width > near_width > 0


def test_autoregression_matches_closed_form_at_any_lead_time():
    days = np.arange(700)
    sales = 1_000.0 + days
    means = np.array([sales[weekday::7].mean() for weekday in range(7)])
    deviations = sales - means[days % 7]
    ar_coef = min(
        0.99, deviations[7:] @ deviations[:-7] / (deviations[:-7] @ deviations[:-7])
    )
    weeks = np.array([1, 52, 53, 100, 400_000])

    forecasts, variance_factors = Autoregression((7,)).forecast(
        days, sales, days[-1] + 7 * weeks
    )
    assert forecasts == pytest.approx(
        means[days[-1] % 7] + deviations[-1] * ar_coef**weeks
    )
    assert variance_factors == pytest.approx(
        (1 - ar_coef ** (2 * weeks)) / (1 - ar_coef**2)
    )
    assert forecasts[3] > forecasts[4] + 50
