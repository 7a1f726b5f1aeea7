"""Evaluate the horizon's sales forecast and opening plan against incoming reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from tillbook.analysis.store_days import drop_null_keys, planned_days
from tillbook.functions.dates import weekday_no
from tillbook.functions.missing import all_not_null
from tillbook.functions.retail import is_closed, is_open, is_trading_day
from tillbook.functions.stats import ratio
from tillbook.preparation.updates import latest_version, winning_reports
from tillbook.schemas import REPORTS_SCHEMA, STORE_DAY
from tillbook.sources.change_log import ChangeLog
from tillbook.sources.folders import create_table
from tillbook.streaming.runner import create_foreach_batch_writer, start

FORECASTS_TABLE = "forecasts"
SCORED_DAYS_TABLE = "scored_days"

_SCORED_DAYS_SCHEMA = StructType(
    [
        *REPORTS_SCHEMA,
        StructField("closed", BooleanType()),
        StructField("forecast", DoubleType()),
    ]
)


def forecast_by_weekday_mean(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Forecast sales for each planned store-day.

    The forecast is 0 on ``closed`` days, otherwise the store's trading-day mean for that weekday.
    """
    weekday = weekday_no("date").alias("weekday")
    trading_days = drop_null_keys(history).filter(is_trading_day())
    means = trading_days.groupBy("store_id", weekday).agg(F.avg("sales").alias("mean"))
    days = (
        planned_days(horizon)
        .select("*", weekday)
        .join(means, ["store_id", "weekday"], "left")
    )
    forecast = F.when(F.col("closed"), 0.0).otherwise(F.col("mean"))
    return days.select(*STORE_DAY, "closed", forecast.alias("forecast"))


def _get_scored_days_changelog(spark: SparkSession, output_dir: str) -> ChangeLog:
    def get_latest_records(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*STORE_DAY, "closed", "forecast")
        return grouped.agg(latest_version().alias("latest")).select("*", "latest.*")

    return ChangeLog(
        spark,
        f"{output_dir}/{SCORED_DAYS_TABLE}",
        _SCORED_DAYS_SCHEMA,
        get_latest_records,
    )


def start_forecast_accuracy(
    reports: DataFrame,
    forecasts: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table joining each store-day's forecast to its latest report.

    Forecasts are saved on the first run so that restarts evaluate the same snapshot. Selecting the
    latest version is idempotent, so the query is stateless.
    """
    spark = reports.sparkSession
    create_table(
        forecasts.filter(all_not_null("forecast")), output_dir, FORECASTS_TABLE
    )
    saved_forecasts = spark.read.schema(forecasts.schema).parquet(
        f"{output_dir}/{FORECASTS_TABLE}"
    )
    changelog = _get_scored_days_changelog(spark, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changelog.append(
            winning_reports(batch_df).join(saved_forecasts, list(STORE_DAY)), batch_id
        )

    return start(
        create_foreach_batch_writer(reports, "append", write_batch),
        output_dir,
        interval,
    )


def read_forecast_accuracy(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return sales totals, MAE, WAPE and the number of opening plan deviations per store.

    Only days with reported sales are included.
    """
    abs_error = F.abs(F.col("sales") - F.col("forecast"))
    is_off_plan = F.when(F.col("closed"), is_open()).otherwise(is_closed())
    scored_days = (
        _get_scored_days_changelog(spark, output_dir)
        .read()
        .filter(all_not_null("sales"))
    )
    return scored_days.groupBy("store_id").agg(
        F.count("*").alias("n_days"),
        F.sum("forecast").alias("forecast_sales"),
        F.sum("sales").alias("actual_sales"),
        F.avg(abs_error).alias("mae"),
        ratio(F.sum(abs_error), F.sum(F.abs(F.col("sales").cast("double")))).alias(
            "wape"
        ),
        F.count_if(is_off_plan).alias("n_off_plan"),
    )
