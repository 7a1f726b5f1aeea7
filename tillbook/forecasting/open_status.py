"""Estimation of the probability that a store is open on a given day.

The estimate is the store's recency-weighted open rate for that weekday, multiplied on state
holidays by a per-store holiday factor. Both are shrunk towards the chain-wide values, which are
also the fallback for new stores.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analysis.store_days import drop_null_keys
from tillbook.forecasting import HORIZON_DAYS
from tillbook.functions.dates import weekday_no
from tillbook.functions.retail import is_closed, is_open, planned_event_flags
from tillbook.functions.stats import total
from tillbook.operators.reshape import stack
from tillbook.schemas import STORE_DAY
from tillbook.sources.scratch import materialize

_HALF_LIFE_DAYS = 180
# Weight of the prior, as an equivalent number of observed days.
_PRIOR_DAYS = 0.5


def _aggregate_store_days(panel: DataFrame, **agg_exprs: Column) -> DataFrame:
    is_holiday = F.max(planned_event_flags()["state_holiday"]) == 1
    return (
        drop_null_keys(panel)
        .groupBy(*STORE_DAY)
        .agg(
            is_holiday.alias("holiday"),
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        .withColumn("weekday", weekday_no("date"))
    )


def _shrink_to_prior(
    prior: Column | float, successes: Column, trials: Column
) -> Column:
    return (successes + _PRIOR_DAYS * prior) / (trials + _PRIOR_DAYS)


def _estimate_open_probability(
    labelled_days: DataFrame, forecast_days: DataFrame, as_of: date | None
) -> DataFrame:
    """Fit open rates on ``labelled_days`` and add ``p_open`` to ``forecast_days``."""
    weight = F.pow(0.5, F.datediff(F.lit(as_of).cast("date"), "date") / _HALF_LIFE_DAYS)
    is_holiday = F.col("holiday")
    open_weight = weight * F.col("actual")
    weight_exprs = {
        "days": F.when(~is_holiday, weight),
        "opened": F.when(~is_holiday, open_weight),
        "holidays": F.when(is_holiday, weight),
        "holidays_opened": F.when(is_holiday, open_weight),
    }
    agg_exprs = (total(expr).alias(name) for name, expr in weight_exprs.items())
    store_counts = materialize(
        labelled_days.groupBy("store_id", "weekday").agg(*agg_exprs), "opening-habits"
    )

    def estimate_open_rates(
        counts: DataFrame,
        partition_cols: list[str],
        prior_rate: Column,
        holiday_factor: Column,
    ) -> DataFrame:
        """Estimate open rates and holiday factors, weighting holidays by weekday open rate."""
        window = Window.partitionBy(*partition_cols)
        expected_openings = F.sum(F.col("holidays") * F.col("habit")).over(window)
        holiday_factor = _shrink_to_prior(
            holiday_factor, F.sum("holidays_opened").over(window), expected_openings
        )
        open_rate = _shrink_to_prior(prior_rate, F.col("opened"), F.col("days"))
        return counts.withColumn("habit", open_rate).select(
            *partition_cols,
            "weekday",
            "habit",
            F.least(holiday_factor, F.lit(1.0)).alias("staying")
        )

    default_prior = F.lit(0.5)
    chain_counts = store_counts.groupBy("weekday").agg(
        *(F.sum(name).alias(name) for name in weight_exprs)
    )
    # Safe to broadcast: the chain rates have one row per weekday.
    chain_rates = F.broadcast(
        estimate_open_rates(chain_counts, [], default_prior, default_prior).toDF(
            "weekday", "chain_habit", "chain_staying"
        )
    )
    store_rates = estimate_open_rates(
        store_counts.join(chain_rates, "weekday"),
        ["store_id"],
        F.col("chain_habit"),
        F.col("chain_staying"),
    )
    holiday_factor = F.when(
        is_holiday, F.coalesce("staying", "chain_staying", default_prior)
    ).otherwise(1.0)
    return (
        forecast_days.join(store_rates, ["store_id", "weekday"], "left")
        .join(chain_rates, "weekday", "left")
        .withColumn(
            "p_open", F.coalesce("habit", "chain_habit", default_prior) * holiday_factor
        )
    )


def predict_open_status(
    history: DataFrame, horizon: DataFrame, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return ``p_open`` for the ``holdout`` period (with ``actual`` status) and the ``future``.

    The holdout covers the last ``holdout_days`` and is predicted from earlier days. The future
    covers every planned store-day with a null open status and is predicted from the full history.
    """
    labelled_days = materialize(
        _aggregate_store_days(
            history.filter(is_open() | is_closed()), actual=F.max("open")
        ),
        "open-labels",
    )
    end_date, cutoff = labelled_days.agg(
        F.max("date"), F.date_sub(F.max("date"), holdout_days)
    ).first()
    is_train = F.col("date") <= F.lit(cutoff).cast("date")
    unlabelled_days = _aggregate_store_days(
        horizon, unknown=F.bool_or(F.col("open").isNull())
    ).filter("unknown")
    predictions_by_period = {
        "holdout": _estimate_open_probability(
            labelled_days.filter(is_train), labelled_days.filter(~is_train), cutoff
        ),
        "future": _estimate_open_probability(labelled_days, unlabelled_days, end_date),
    }
    predictions = stack(
        df.withColumn("period", F.lit(period))
        for period, df in predictions_by_period.items()
    )
    return predictions.select("period", *STORE_DAY, "actual", "p_open")
