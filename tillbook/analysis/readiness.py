"""Forecast readiness checks on each store's history and horizon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analysis.store_days import drop_null_keys
from tillbook.functions.missing import all_not_null
from tillbook.functions.retail import is_active_while_closed
from tillbook.functions.stats import clamp, ratio, total
from tillbook.operators.continuity import (
    date_coverage,
    series_sizes,
    series_spans,
    with_missing_days,
)
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import last_rows
from tillbook.operators.quality import rows_with_null
from tillbook.operators.reshape import stack
from tillbook.schemas import FLAGS, STORE_DAY
from tillbook.sources.scratch import materialize

# Columns reported from a store's latest observations to help assess its opening pattern.
REQUIRED_VALUE_COLUMNS = ("open", "sales", "promo")


def _drop_null_store_ids(df: DataFrame) -> DataFrame:
    return df.filter(all_not_null("store_id"))


def check_horizon_alignment(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Check that each store's horizon has all dates and starts the day after its history ends."""
    history_ends = (
        _drop_null_store_ids(history)
        .groupBy("store_id")
        .agg(F.max("date").alias("history_end"))
    )
    horizon_spans = series_spans(
        _drop_null_store_ids(horizon), "store_id", "date", n_obs=all_not_null("date")
    )
    n_horizon_dates = date_coverage(horizon, "date").select("n_dates").scalar()
    lead_days = F.datediff("start_date", "history_end")
    return (
        history_ends.join(horizon_spans, "store_id", "full")
        .select(
            "store_id",
            "history_end",
            F.col("start_date").alias("future_start"),
            F.col("end_date").alias("future_end"),
            "n_obs",
            F.col("actual_days").alias("n_dates"),
            lead_days.alias("lead_days"),
            (lead_days.eqNullSafe(1) & (F.col("actual_days") == n_horizon_dates)).alias(
                "aligned"
            ),
        )
        .fillna({"n_obs": 0, "n_dates": 0})
    )


def build_quality_scorecard(
    history: DataFrame, horizon: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return data quality counts and a ``ready`` flag for every store found in any input."""
    sizes = series_sizes(
        _drop_null_store_ids(history),
        *STORE_DAY,
        null_sales=F.col("sales").isNull(),
        closed_violations=is_active_while_closed(),
    )
    history_counts = with_missing_days(sizes).withColumnRenamed(
        "n_rows", "history_rows"
    )
    horizon_counts = _drop_null_store_ids(horizon).select(
        "store_id",
        F.lit(1).alias("future_rows"),
        F.col("open").isNull().cast("int").alias("open_missing"),
    )
    listing_counts = _drop_null_store_ids(stores).select(
        "store_id", F.lit(1).alias("meta_rows")
    )
    count_cols = (
        "history_rows",
        "future_rows",
        "meta_rows",
        "duplicate_keys",
        "missing_days",
        "null_sales",
        "closed_violations",
        "open_missing",
    )
    is_ready = (
        (F.least("history_rows", "future_rows") > 0)
        & (F.col("meta_rows") == 1)
        & (F.greatest("duplicate_keys", "missing_days", "open_missing") == 0)
    )
    return (
        stack([history_counts, horizon_counts, listing_counts])
        .groupBy("store_id")
        .agg(*(total(name).alias(name) for name in count_cols))
        .withColumn("ready", is_ready)
    )


def missing_open_context(
    history: DataFrame, horizon: DataFrame, n: int = 30
) -> DataFrame:
    """Return the latest ``n`` observations for each store with a null ``open`` in its horizon."""
    affected_stores = (
        _drop_null_store_ids(rows_with_null(horizon, "open"))
        .groupBy("store_id")
        .agg(F.count("*").alias("open_missing"))
    )
    observations = drop_null_keys(history).select(*STORE_DAY, *REQUIRED_VALUE_COLUMNS)
    matched_rows = lookup(
        observations,
        materialize(affected_stores, "lacking-stores"),
        ["store_id"],
        "inner",
    )
    return last_rows(
        matched_rows, ["store_id"], ["date", *REQUIRED_VALUE_COLUMNS], n
    ).select("store_id", "open_missing", "ordinal", "date", *REQUIRED_VALUE_COLUMNS)


def covariate_shift(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Compute the total variation distance between history and horizon per store and flag.

    Only stores present in both panels are included.
    """
    panels = {"history": history, "future": horizon}
    combination_counts = stack(
        _drop_null_store_ids(panel)
        .groupBy("store_id", *FLAGS)
        .agg(F.count("*").alias(panel_name))
        for panel_name, panel in panels.items()
    )
    group_keys = ["store_id", "column_name"]
    value_counts = (
        combination_counts.withColumns(
            {name: F.col(name).cast("string") for name in FLAGS}
        )
        .unpivot(["store_id", *panels], list(FLAGS), "column_name", "value")
        .groupBy(*group_keys, "value")
        .agg(*(total(panel_name).alias(panel_name) for panel_name in panels))
    )
    has_value = all_not_null("value")
    non_null_counts = (
        value_counts.groupBy(group_keys)
        .agg(
            *(
                total(F.when(has_value, F.col(panel_name))).alias(f"n_{panel_name}")
                for panel_name in panels
            ),
            (F.least(*map(F.sum, panels)) > 0).alias("in_both"),
        )
        .filter("in_both")
    )
    history_share, horizon_share = (
        ratio(F.col(panel_name), F.col(f"n_{panel_name}")) for panel_name in panels
    )
    shift = F.sum(F.when(has_value, F.abs(history_share - horizon_share))) / 2
    return (
        value_counts.join(non_null_counts, group_keys)
        .groupBy(*group_keys, "n_history", "n_future")
        .agg(clamp(shift, 0, 1).alias("shift"))
    )
