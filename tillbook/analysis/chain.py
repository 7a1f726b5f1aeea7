"""Chain-wide sales analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analysis.store_days import drop_null_keys
from tillbook.functions.dates import WEEKDAYS, weekday_name, weekday_no
from tillbook.functions.labels import explode_records, label_values, make_struct
from tillbook.functions.missing import all_not_null
from tillbook.functions.retail import (
    is_closed,
    is_open,
    planned_event_flags,
    is_trading_day,
)
from tillbook.functions.stats import ratio, total
from tillbook.operators.correlation import joined_correlation_matrix
from tillbook.operators.effects import daily_totals, rolling_mean
from tillbook.operators.ordering import number_rows, preview
from tillbook.operators.reshape import label_table, stack
from tillbook.operators.two_way import level_and_date_effects
from tillbook.schemas import NO_HOLIDAY

CORRELATION_COLUMNS = (
    "sales",
    "customers",
    "promo",
    "school_holiday",
    "competition_distance",
)
PROMO_LABELS = {0: "No Promotion", 1: "Promotion"}


def sales_trend(history: DataFrame) -> DataFrame:
    """Return total sales per date and their trailing seven-row mean, ``rolling_7``."""
    return rolling_mean(daily_totals(history, "date", "sales"), "date", "sales")


def correlations(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the correlation matrix of ``CORRELATION_COLUMNS`` without imputing distances."""
    return joined_correlation_matrix(history, stores, "store_id", CORRELATION_COLUMNS)


def chart_bars(totals: DataFrame, correlation: DataFrame) -> DataFrame:
    """Compute mean sales by weekday, promotion and holiday, for ``all`` days and ``open`` days.

    ``totals`` holds the sum and non-null count ``n`` of ``sales`` by date and flags. An extra row
    reports the correlation between customers and sales, taken from ``r`` in ``correlation``.
    """
    daily_aggs = totals.withColumns(
        {"weekday": weekday_no("date"), "is_open": is_open()}
    )
    all_weekdays = label_table(totals.sparkSession, "name", WEEKDAYS).select(
        F.col("ordinal").alias("weekday"), F.lit(True).alias("is_open")
    )
    weekday, promo = F.col("weekday"), F.col("promo")
    charts = [
        make_struct(chart="weekday", number=weekday, label=weekday_name(weekday)),
        make_struct(
            chart="promo", number=promo, label=label_values(promo, PROMO_LABELS)
        ),
        make_struct(chart="state_holiday", number=0, label=F.col("state_holiday")),
    ]
    scopes = F.when(F.col("is_open"), F.lit(["all", "open"])).otherwise(F.lit(["all"]))
    bars = (
        stack([daily_aggs, all_weekdays])
        .withColumn("scope", F.explode(scopes))
        .select("scope", "sales", "n", explode_records(charts))
        .filter(F.col("label").isNotNull())
        .groupBy("chart", "scope", "number", "label")
        .agg(ratio(F.sum(F.col("sales").cast("double")), F.sum("n")).alias("value"))
    )
    correlation_row = correlation.select(
        explode_records(
            [
                make_struct(
                    chart="correlation", scope="all", label="customers", ordinal=1
                )
            ]
        ),
        F.col("r").alias("value"),
    )
    numbered_bars = number_rows(
        bars, ["number", "label"], ["chart", "scope"], unique=True
    )
    return stack([numbered_bars, correlation_row]).select(
        "chart", "scope", "label", F.col("ordinal").cast("int"), "value"
    )


def peak_days(history: DataFrame, n: int = 20, lookback_weeks: int = 4) -> DataFrame:
    """Return the ``n`` dates on which sales most exceeded their baseline.

    The baseline is the mean for the same weekday over the preceding ``lookback_weeks`` weeks.
    """
    event_shares = {
        f"{name}_share": F.avg(event) for name, event in planned_event_flags().items()
    }
    daily_sales = (
        history.filter(all_not_null("date"))
        .groupBy("date")
        .agg(
            total("sales").alias("sales"),
            *(expr.alias(name) for name, expr in event_shares.items()),
        )
    )
    lookback_window = (
        Window.partitionBy(weekday_no("date"))
        .orderBy(F.unix_date("date"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    baseline = F.when(
        F.count("*").over(lookback_window) == lookback_weeks,
        F.avg("sales").over(lookback_window),
    )
    candidates = daily_sales.select(
        "date", "sales", baseline.alias("baseline"), *event_shares
    )
    excess = F.col("sales") - F.col("baseline")
    return preview(
        candidates.filter(all_not_null("baseline")), [excess.desc(), "date"], n
    )


def compare_holidays_to_baseline(history: DataFrame) -> DataFrame:
    """Compute the closure rate and the ratio of open-day sales to baseline per holiday code.

    The baseline is the same store's mean sales on open non-holidays of the same weekday.
    """
    valid_rows = drop_null_keys(history).withColumn("weekday", weekday_no("date"))
    baselines = (
        valid_rows.filter(is_trading_day() & (F.col("state_holiday") == NO_HOLIDAY))
        .groupBy("store_id", "weekday")
        .agg(F.avg("sales").alias("baseline"))
    )
    holidays = (
        valid_rows.filter(F.col("state_holiday") != NO_HOLIDAY)
        .groupBy("store_id", "weekday", "state_holiday")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("open").alias("n_known"),
            F.count_if(is_closed()).alias("n_closed"),
            F.count_if(is_trading_day()).alias("n_traded"),
            F.sum(F.when(is_open(), F.col("sales").cast("double"))).alias("sales"),
        )
    )
    has_baseline = all_not_null("baseline")
    sales = F.sum(F.when(has_baseline, F.col("sales")))
    return (
        holidays.join(baselines, ["store_id", "weekday"], "left")
        .groupBy("state_holiday")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            ratio(F.sum("n_closed"), F.sum("n_known")).alias("closed_share"),
            total(F.when(has_baseline, F.col("n_traded"))).alias("n_compared"),
            ratio(sales, F.sum(F.col("n_traded") * F.col("baseline"))).alias(
                "demand_ratio"
            ),
        )
    )


def store_and_day_effects(history: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit multiplicative store and date effects to positive open-day sales and union them."""
    positive_sales = drop_null_keys(history).filter(is_open() & (F.col("sales") > 0))
    store_effects, date_effects = level_and_date_effects(
        positive_sales, "store_id", "date", "sales", iterations
    )
    return stack(
        effects.select(
            F.lit(kind).alias("kind"),
            F.col(key).cast("string").alias("label"),
            "n_rows",
            "effect",
        )
        for kind, key, effects in (
            ("store", "store_id", store_effects),
            ("date", "date", date_effects),
        )
    )
