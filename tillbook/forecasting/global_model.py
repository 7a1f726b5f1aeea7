"""Global sales model for all stores: a daily lift multiplied by a per-store profile.

The lift measures sales relative to a typical day. It is a linear regression on calendar features,
planned events, store type and assortment, trained on all stores together. The store profile
captures the remaining effects: baseline sales (size) per weekday, the store's promotion response,
and a correction for recent performance relative to its history.
"""

from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.analysis.store_days import compute_open_day_means, planned_days
from tillbook.forecasting import HORIZON_DAYS
from tillbook.functions.dates import weekday_no
from tillbook.functions.labels import constant
from tillbook.functions.stats import clamp_non_negative, ratio
from tillbook.operators.reshape import stack
from tillbook.schemas import STORE_DAY
from tillbook.sources.folders import publishing
from tillbook.sources.scratch import materialize

MODEL_SUBDIR = "model"

# Categories with their own coefficients; all other values share a single bucket.
KNOWN_CATEGORIES = {"store_type": ["a", "b", "c", "d"], "assortment": ["a", "b", "c"]}

_REG_PARAM = 0.001
_MIN_LIFT = 0.05
_RECENT_HALF_LIFE_DAYS = 21
# Weight, in days, of the prior that shrinks a store's correction factors towards 1.
_PRIOR_DAYS = 1.0


@dataclass(frozen=True)
class GlobalModel:
    """Fitted lift regression, per-store profiles and chain-wide baseline sales per weekday."""

    regression: LinearRegressionModel
    profiles: DataFrame
    chain_sizes: DataFrame

    def predict(self, store_days: DataFrame) -> DataFrame:
        """Add ``forecast`` to ``with_category_indices`` output. New stores use chain baselines."""
        weekday = F.col("weekday")
        baseline = F.coalesce(
            F.col("sizes")[weekday], "mean_size", "chain_size", F.lit(0.0)
        )
        promo_response = F.coalesce(F.col("responses")[F.col("promo")], F.lit(1.0))
        forecast = (
            baseline
            * promo_response
            * F.coalesce("recent", F.lit(1.0))
            * _predict_lift(self.regression)
        )
        # Safe to broadcast: the chain baselines have one row per weekday.
        return (
            store_days.join(self.profiles, "store_id", "left")
            .join(F.broadcast(self.chain_sizes), "weekday", "left")
            .select(*store_days.columns, forecast.alias("forecast"))
        )

    def forecast(self, horizon: DataFrame, stores: DataFrame) -> DataFrame:
        """Return a ``forecast`` for each planned store-day."""
        predictions = self.predict(with_category_indices(planned_days(horizon), stores))
        forecast = F.when(F.col("closed"), 0.0).otherwise(F.col("forecast"))
        return predictions.select(*STORE_DAY, forecast.alias("forecast"))

    def save(self, base_dir: str) -> None:
        """Save the model under ``base_dir``, fully replacing any existing model."""
        with publishing(self.profiles.sparkSession, base_dir) as staging_dir:
            self.regression.save(f"{staging_dir}/{MODEL_SUBDIR}/regression")
            self.profiles.write.parquet(f"{staging_dir}/{MODEL_SUBDIR}/profiles")
            self.chain_sizes.write.parquet(f"{staging_dir}/{MODEL_SUBDIR}/chain_sizes")

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "GlobalModel":
        """Load the model saved under ``base_dir``. It does not need the history to forecast."""
        return cls(
            LinearRegressionModel.load(f"{base_dir}/{MODEL_SUBDIR}/regression"),
            spark.read.parquet(f"{base_dir}/{MODEL_SUBDIR}/profiles"),
            spark.read.parquet(f"{base_dir}/{MODEL_SUBDIR}/chain_sizes"),
        )


def with_category_indices(store_days: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the weekday and 1-based category indices (0 if unknown) to distinct store-days."""
    index_cols = (
        F.max(F.array_position(F.lit(categories), F.col(name))).cast("int").alias(name)
        for name, categories in KNOWN_CATEGORIES.items()
    )
    indexed = store_days.join(
        stores.groupBy("store_id").agg(*index_cols), "store_id", "left"
    )
    return indexed.fillna(0, list(KNOWN_CATEGORIES)).withColumn(
        "weekday", weekday_no("date")
    )


def _active_feature_indices() -> tuple[list[Column], int]:
    """Return the indices of a row's active one-hot features and the total number of features."""
    promo = F.col("promo")
    feature_groups = [
        ((F.col("weekday") - 1) * 2 + promo, 14),
        (F.weekofyear("date") - 1, 53),
        (F.dayofmonth("date") - 1, 31),
        (F.col("state_holiday"), 2),
        (F.col("school_holiday"), 2),
        *(
            (F.col(name) * 2 + promo, 2 * len(categories) + 2)
            for name, categories in KNOWN_CATEGORIES.items()
        ),
    ]
    *offsets, n_features = accumulate((size for _, size in feature_groups), initial=0)
    return [
        index + offset for (index, _), offset in zip(feature_groups, offsets)
    ], n_features


def _predict_lift(regression: LinearRegressionModel) -> Column:
    weights = constant(regression.coefficients.toArray().tolist(), "array<double>")
    active_indices, _ = _active_feature_indices()
    lift = sum(
        (weights[index] for index in active_indices), F.lit(regression.intercept)
    )
    return F.greatest(lift, F.lit(_MIN_LIFT))


def fit_lift(store_days: DataFrame) -> LinearRegressionModel:
    """Regress sales, normalised by the store's weekday mean, on the one-hot features.

    Rows with identical features are first aggregated into one weighted row, giving the same fit.
    """
    active_indices, n_features = _active_feature_indices()
    weekday_mean = F.avg("sales").over(Window.partitionBy("store_id", "weekday"))
    weighted_rows = (
        store_days.withColumn("sales", clamp_non_negative(F.col("sales")))
        .withColumn("usual", weekday_mean)
        .filter(F.col("usual") > 0)
        .groupBy(F.array(*active_indices).alias("active"))
        .agg(
            (F.sum("sales") / F.sum("usual")).alias("label"),
            F.sum("usual").alias("weight"),
        )
    )
    # A dummy row with lift 1 and negligible weight keeps the fit defined when there are no sales.
    dummy_row = store_days.sparkSession.range(1, numPartitions=1).select(
        F.array().cast("array<int>").alias("active"),
        F.lit(1.0).alias("label"),
        F.lit(1e-6).alias("weight"),
    )
    one_hot_features = F.transform(
        F.sequence(F.lit(0), F.lit(n_features - 1)),
        lambda index: F.array_contains("active", index).cast("double"),
    )
    training_data = materialize(stack([weighted_rows, dummy_row]), "pooled-days")
    estimator = LinearRegression(
        weightCol="weight", regParam=_REG_PARAM, solver="normal"
    )
    return estimator.fit(
        training_data.withColumn("features", array_to_vector(one_hot_features))
    )


def fit_profiles(
    store_days: DataFrame, regression: LinearRegressionModel, as_of: date | None
) -> GlobalModel:
    """Fit store profiles on top of the lift regression, measuring recency from ``as_of``."""
    sales = clamp_non_negative(F.col("sales"))
    lift = F.col("lift")
    recency_weight = F.pow(
        0.5, F.datediff(F.lit(as_of).cast("date"), "date") / _RECENT_HALF_LIFE_DAYS
    )
    group_totals = materialize(
        store_days.withColumn("lift", _predict_lift(regression))
        .groupBy("store_id", "weekday", "promo")
        .agg(
            F.sum(sales).alias("sales"),
            F.sum(lift).alias("lift"),
            F.sum(recency_weight * sales).alias("recent_sales"),
            F.sum(recency_weight * lift).alias("recent_lift"),
        ),
        "store-cells",
    )

    def estimate_factor(
        actual_col: str,
        expected: Column,
        *partition_cols: str,
        prior: Column | float = 0.0,
    ) -> Column:
        window = Window.partitionBy("store_id", *partition_cols)
        return ratio(
            F.sum(actual_col).over(window) + prior, F.sum(expected).over(window) + prior
        )

    baseline = F.col("size")
    promo_response = F.col("response")
    prior = F.col("mean_size") * _PRIOR_DAYS
    recent_factor = estimate_factor(
        "recent_sales", baseline * promo_response * F.col("recent_lift"), prior=prior
    )
    profiles = (
        group_totals.withColumn("mean_size", estimate_factor("sales", lift))
        .withColumn("size", estimate_factor("sales", lift, "weekday"))
        .withColumn(
            "response", estimate_factor("sales", baseline * lift, "promo", prior=prior)
        )
        .withColumn("recent", recent_factor)
        .groupBy("store_id")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("weekday", baseline))).alias(
                "sizes"
            ),
            F.map_from_entries(F.collect_set(F.struct("promo", promo_response))).alias(
                "responses"
            ),
            F.max("mean_size").alias("mean_size"),
            F.max("recent").alias("recent"),
        )
    )
    chain_sizes = group_totals.groupBy("weekday").agg(
        (F.sum("sales") / F.sum(lift)).alias("chain_size")
    )
    return GlobalModel(regression, profiles, chain_sizes)


def train_test_and_forecast(
    history: DataFrame,
    horizon: DataFrame,
    stores: DataFrame,
    output_dir: str,
    holdout_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecasts for the ``holdout`` period (with ``actual`` sales) and the ``future``.

    The regression is trained without the last ``holdout_days``. For the future forecast, the
    profiles are refitted with the holdout included, and that model is saved under ``output_dir``.
    """
    store_days = materialize(
        with_category_indices(compute_open_day_means(history), stores), "open-days"
    )
    end_date, cutoff = store_days.agg(
        F.max("date"), F.date_sub(F.max("date"), holdout_days)
    ).first()
    is_train = F.col("date") <= F.lit(cutoff).cast("date")

    regression = fit_lift(store_days.filter(is_train))
    eval_model = fit_profiles(store_days.filter(is_train), regression, cutoff)
    holdout = store_days.filter(~is_train).join(
        eval_model.profiles, "store_id", "left_semi"
    )
    final_model = fit_profiles(store_days, regression, end_date)
    final_model.save(output_dir)

    forecasts_by_period = {
        "holdout": eval_model.predict(holdout).withColumnRenamed("sales", "actual"),
        "future": final_model.forecast(horizon, stores),
    }
    forecasts = stack(
        df.withColumn("period", F.lit(period))
        for period, df in forecasts_by_period.items()
    )
    return forecasts.select("period", *STORE_DAY, "actual", "forecast")
