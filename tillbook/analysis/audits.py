"""Profiling reports for the three inputs. Each is a dict of DataFrames, including a summary."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analysis import chain
from tillbook.concurrency import run_in_parallel
from tillbook.functions.labels import explode_records, make_struct
from tillbook.functions.missing import is_distinct_from, nan_to_null
from tillbook.functions.retail import is_closed
from tillbook.functions.stats import pearson, total
from tillbook.operators import continuity, profile, quality
from tillbook.operators.distribution import box_stats, histogram
from tillbook.operators.effects import group_ranges
from tillbook.operators.key_sets import key_differences, key_set_sizes, key_sets_equal
from tillbook.operators.ordering import preview
from tillbook.operators.reshape import concat_columns, stack
from tillbook.operators.sampling import sample_n
from tillbook.operators.tallies import ROW_COUNT_COLUMN, tally
from tillbook.schemas import (
    FLAGS,
    HISTORY,
    HORIZON,
    MEASURES,
    STORE_CODES,
    STORE_DAY,
    STORES,
)
from tillbook.sources.scratch import materialize

Report = dict[str, DataFrame]

# Each check finds stores present in the first dataset but missing from the second.
COVERAGE_CHECKS = {
    "history_unlisted": (HISTORY, STORES),
    "future_unlisted": (HORIZON, STORES),
    "listed_without_history": (STORES, HISTORY),
}

_EXTENT_METRICS = ("n_rows", "n_columns", "start_date", "end_date", "n_dates")
_DUPLICATE_METRICS = ("duplicate_rows", "duplicate_keys")


def first_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, ordered by date (if present) and then all other columns."""
    return preview(df, sorted(df.columns, key=lambda name: name != "date"), n)


def find_coverage_mismatches(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the stores flagged by each check in ``COVERAGE_CHECKS``."""
    return key_differences(inputs, "store_id", list(COVERAGE_CHECKS.values()))


def _make_finding(
    check: str, dataset: Column | str, value: Column, subject: object = "all"
) -> Column:
    return make_struct(
        check_name=check,
        dataset=dataset,
        subject=F.lit(subject).cast("string"),
        value=value.cast("bigint"),
    )


def build_input_findings(
    inputs: Mapping[str, DataFrame], column_profiles: DataFrame
) -> DataFrame:
    """Return one row per finding on shapes, missing values, store sets and history continuity.

    ``column_profiles`` is the ``schema_profile`` of the inputs by dataset.
    """
    dataset = F.col("dataset")
    n_missing = F.col("n_missing")
    shapes = column_profiles.groupBy(dataset).agg(
        F.max(F.col("n_present") + n_missing).alias("rows"),
        F.count("*").alias("columns"),
    )
    incomplete_columns = column_profiles.filter(n_missing > 0)
    spans = materialize(
        continuity.series_spans(inputs[HISTORY], *STORE_DAY), "series-spans"
    )
    datasets = {**inputs, HISTORY: spans}
    key_counts = key_set_sizes(datasets, "store_id")
    key_matches = key_sets_equal(datasets, "store_id")
    date_range = spans.agg(F.min("start_date"), F.max("end_date")).toDF(
        "first_date", "last_date"
    )
    gaps = continuity.gap_distribution(continuity.with_missing_days(spans.dropna()))

    left = F.col("left_name")
    right = F.col("right_name")
    date_bounds = {name: F.date_format(name, "yyyyMMdd") for name in date_range.columns}
    findings = [
        (
            shapes,
            [_make_finding(name, dataset, F.col(name)) for name in ("rows", "columns")],
        ),
        (
            incomplete_columns,
            [_make_finding("missing", dataset, n_missing, F.col("column_name"))],
        ),
        (key_counts, [_make_finding("stores", dataset, F.col("n_keys"))]),
        (key_matches, [_make_finding("same_stores", left, F.col("is_equal"), right)]),
        (
            date_range,
            [_make_finding(name, HISTORY, day) for name, day in date_bounds.items()],
        ),
        (
            gaps,
            [_make_finding("gaps", HISTORY, F.col("n_keys"), F.col("missing_days"))],
        ),
    ]
    return stack(df.select(explode_records(records)) for df, records in findings)


def _build_frequency_table(
    df: DataFrame, cols: Sequence[str], weight: str | None = None
) -> DataFrame:
    return profile.with_shares(
        profile.value_counts(df, cols, dropna=False, weight=weight)
    )


def _compute_panel_totals(
    panel: DataFrame, sizes: DataFrame, dates: DataFrame, *count_cols: str
) -> DataFrame:
    """Return one row of metrics common to both panels, mostly summed from ``series_sizes``."""
    return concat_columns(
        sizes.agg(
            F.lit(len(panel.columns)).alias("n_columns"),
            F.count("store_id").alias("n_stores"),
            *(
                total(name).alias(name)
                for name in ("n_rows", "duplicate_keys", *count_cols)
            ),
        ),
        continuity.date_coverage(dates, "date"),
        quality.duplicate_rows(panel).toDF("duplicate_rows"),
    )


def build_history_report(history: DataFrame) -> Report:
    """Report size, date range, continuity, duplicates and closed-day sales, with detail tables.

    Scans the history four times: for per-store counts, value counts, duplicates and the preview.
    """
    calendar_cols = ["date", *(flag for flag in FLAGS if flag != "open")]
    other_groupings = (
        [name]
        for name in history.columns
        if name not in (*calendar_cols, "open", *MEASURES)
    )
    sales, customers, dates, *other_counts = tally(
        history,
        [["open", "sales"], ["open", "customers"], calendar_cols, *other_groupings],
    )
    # The union counts each cell of the history exactly once; all other entries are null.
    value_counts = stack(
        [
            sales,
            customers.drop("open"),
            dates.withColumn("_all", F.col(ROW_COUNT_COLUMN)),
            *other_counts,
        ]
    )
    non_null_counts = {
        name: total(
            F.when(nan_to_null(value_counts, name).isNotNull(), F.col(ROW_COUNT_COLUMN))
        )
        for name in history.columns
    }
    violations = {
        f"closed_with_{name}": is_closed() & is_distinct_from(F.col(name), 0)
        for name in MEASURES
    }
    sizes = materialize(
        continuity.series_sizes(history, *STORE_DAY, **violations), "series-sizes"
    )
    spans = sizes.select("store_id", "start_date", "end_date", "actual_days").dropna()
    store_continuity = continuity.with_missing_days(spans)
    gaps = continuity.gap_summary(store_continuity).withColumnRenamed(
        "n_with_gaps", "stores_with_gaps"
    )
    summary = concat_columns(
        _compute_panel_totals(history, sizes, dates, *violations), gaps
    ).select(
        *_EXTENT_METRICS,
        "n_stores",
        "stores_with_gaps",
        "all_complete",
        *_DUPLICATE_METRICS,
        *violations,
    )
    return {
        "summary": summary,
        "columns": profile.column_profile(
            value_counts, history.dtypes, non_null_counts, total("_all")
        ),
        "first_rows": first_rows(history),
        "numeric_summary": profile.describe_numeric(
            value_counts.drop("_all"), weight=ROW_COUNT_COLUMN
        ),
        "text_summary": profile.describe_categorical(
            value_counts, weight=ROW_COUNT_COLUMN
        ),
        "continuity": store_continuity,
        "gap_distribution": continuity.gap_distribution(store_continuity),
        "open_status_ranges": group_ranges(
            stack([sales, customers]), "open", MEASURES, ROW_COUNT_COLUMN
        ),
        "frequencies": stack(
            [
                _build_frequency_table(sales, ["open"], ROW_COUNT_COLUMN),
                _build_frequency_table(dates, calendar_cols[1:], ROW_COUNT_COLUMN),
            ]
        ),
    }


def build_horizon_report(horizon: DataFrame) -> Report:
    """Report the horizon's size, date range, duplicates, panel balance and missing covariates."""
    null_checks = {
        f"{name}_missing": F.col(name).isNull() for name in ("customers", "open")
    }
    sizes = continuity.series_sizes(horizon, *STORE_DAY, **null_checks)
    completeness = continuity.count_complete_keys(
        continuity.observations_per_key(horizon, *STORE_DAY)
    )
    summary = concat_columns(
        _compute_panel_totals(horizon, sizes, horizon, *null_checks), completeness
    ).select(
        *_EXTENT_METRICS, *_DUPLICATE_METRICS, "n_stores", "n_complete", *null_checks
    )
    return {
        "summary": summary,
        "columns": profile.schema_profile(horizon),
        "first_rows": first_rows(horizon),
        "missing_open": quality.rows_with_null(horizon, "open"),
        "frequencies": _build_frequency_table(horizon, FLAGS),
    }


def build_store_list_report(inputs: Mapping[str, DataFrame]) -> Report:
    """Report size, missing values, duplicates, competitor distances and coverage of both panels."""
    stores = inputs[STORES]
    mismatch_counts = (
        F.count_if(
            (F.col("present_in") == present_in) & (F.col("absent_from") == absent_from)
        ).alias(name)
        for name, (present_in, absent_from) in COVERAGE_CHECKS.items()
    )
    quality_metrics = quality.quality_summary(stores, "store_id")
    return {
        "summary": concat_columns(
            profile.table_shape(stores),
            quality_metrics.toDF("n_stores", "missing_cells", "duplicate_rows"),
            quality.duplicate_keys(stores, ["store_id"]).toDF("duplicate_ids"),
            profile.column_range(stores, "competition_distance").toDF(
                "min_distance", "max_distance"
            ),
            find_coverage_mismatches(inputs).agg(*mismatch_counts),
        ),
        "columns": profile.schema_profile(stores),
        "first_rows": first_rows(stores),
        "numeric_summary": profile.describe_numeric(stores),
        "frequencies": _build_frequency_table(stores, STORE_CODES),
    }


def build_exploration_report(history: DataFrame, stores: DataFrame) -> Report:
    """Build the data for all exploratory sales charts, with the bar chart data as the summary.

    Scans the history four times: once for grouped counts, once for correlations and twice for
    the sample.
    """
    daily_aggs, sales_counts, global_aggs = tally(
        history,
        [["date", "open", "promo", "state_holiday"], ["sales"], []],
        sum=F.sum("sales"),
        n=F.count("sales"),
        r=pearson(F.col("customers"), F.col("sales")),
    )
    totals = daily_aggs.withColumnRenamed("sum", "sales")
    chart_tasks = {
        "summary": partial(
            chain.chart_bars, totals, global_aggs.agg(F.max("r").alias("r"))
        ),
        "histogram": partial(histogram, sales_counts, "sales", weight=ROW_COUNT_COLUMN),
        "box_stats": partial(box_stats, sales_counts, "sales", weight=ROW_COUNT_COLUMN),
        "correlation_matrix": partial(chain.correlations, history, stores),
        "daily_trend": partial(chain.sales_trend, totals),
        "scatter_sample": partial(sample_n, history),
    }
    # Run in parallel because several tasks eagerly scan the history when called.
    return run_in_parallel(history.sparkSession, chart_tasks)
