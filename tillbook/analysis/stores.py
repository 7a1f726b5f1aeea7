"""Per-store sales profiles, store similarity and clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analysis.store_days import drop_null_keys
from tillbook.functions.dates import WEEKDAYS, weekday_name, weekday_no
from tillbook.functions.missing import all_not_null
from tillbook.functions.retail import is_open, is_trading_day
from tillbook.functions.stats import fences, pearson, ratio, share, is_non_constant
from tillbook.operators.clustering import k_means
from tillbook.operators.joins import lookup
from tillbook.operators.neighbours import nearest_neighbours
from tillbook.operators.ordering import number_rows, rank_descending
from tillbook.operators.quantiles import summarise
from tillbook.operators.skew import hot_key_condition
from tillbook.sources.scratch import materialize


def filter_trading_rows(history: DataFrame) -> DataFrame:
    """Return open-day rows with a non-null store ID and non-null sales."""
    return history.filter(is_trading_day() & all_not_null("store_id"))


def _compute_sales_statistics(history: DataFrame) -> DataFrame:
    trading_rows = filter_trading_rows(history)
    return summarise(
        trading_rows,
        ["store_id"],
        "sales",
        split=hot_key_condition(trading_rows, ["store_id"]),
    )


def summarise_store_sales(history: DataFrame) -> DataFrame:
    """Compute each store's open-day sales statistics and its ``median_rank`` among all stores."""
    min_max_cols = {name: F.col(name).cast("double") for name in ("min", "max")}
    sales_stats = materialize(
        _compute_sales_statistics(history).withColumns(min_max_cols), "store-sales"
    )
    return rank_descending(sales_stats, "p50", "median_rank")


def compute_sales_fences(history: DataFrame) -> DataFrame:
    """Compute the Tukey fences (``fence_low``, ``fence_high``) of each store's open-day sales."""
    low, high = fences(F.col("p25"), F.col("p75"))
    return _compute_sales_statistics(history).select(
        "store_id", low.alias("fence_low"), high.alias("fence_high")
    )


def find_sales_outliers(history: DataFrame) -> DataFrame:
    """Return open-day rows with sales outside their store's Tukey fences."""
    trading_rows = filter_trading_rows(history).select(
        "store_id", "date", "sales", "promo", "state_holiday"
    )
    rows_with_fences = lookup(
        trading_rows,
        materialize(compute_sales_fences(history), "fences"),
        ["store_id"],
        "inner",
    )
    return rows_with_fences.filter(
        ~F.col("sales").between(F.col("fence_low"), F.col("fence_high"))
    )


def _aggregate_by_weekday(history: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per store, with ``week`` mapping each observed weekday to its aggregates."""
    entry = F.struct("weekday_no", F.struct(*aggregates))
    return (
        drop_null_keys(history)
        .groupBy("store_id", weekday_no("date").alias("weekday_no"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .groupBy("store_id")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("week"))
    )


def build_weekday_profiles(history: DataFrame) -> DataFrame:
    """Return the share of open days and mean sales by weekday, with seven rows per store."""
    weekday_stats = _aggregate_by_weekday(
        history,
        n_rows=F.count("*"),
        open_share=share(is_open()),
        mean_sales=F.avg("sales"),
        mean_open_sales=F.avg(F.when(is_open(), F.col("sales"))),
    )
    weekday = F.col("weekday_no")
    return (
        weekday_stats.withColumn(
            "weekday_no", F.explode(F.sequence(F.lit(1), F.lit(len(WEEKDAYS))))
        )
        .withColumn("day", F.col("week")[weekday])
        .select("store_id", weekday, weekday_name(weekday).alias("weekday"), "day.*")
        .fillna({"n_rows": 0})
    )


def promo_lift(history: DataFrame) -> DataFrame:
    """Compute each store's promotion lift in open-day sales, overall and matched by weekday."""
    groups = {"promo": F.col("promo") == 1, "base": F.col("promo") == 0}
    sales = {
        group: F.when(condition, F.col("sales").cast("double"))
        for group, condition in groups.items()
    }
    weekday_totals = (
        drop_null_keys(history)
        .filter(is_trading_day() & F.col("promo").isin(0, 1))
        .groupBy("store_id", weekday_no("date"))
        .agg(
            *(F.count(values).alias(f"n_{group}") for group, values in sales.items()),
            *(F.sum(values).alias(f"sum_{group}") for group, values in sales.items()),
        )
    )
    means = {group: F.sum(f"sum_{group}") / F.sum(f"n_{group}") for group in groups}
    matched_sales = F.sum(F.when(F.col("n_base") > 0, F.col("sum_promo")))
    baseline_sales = F.sum(F.col("n_promo") * ratio(F.col("sum_base"), F.col("n_base")))
    return weekday_totals.groupBy("store_id").agg(
        *(F.sum(f"n_{group}").alias(f"n_{group}") for group in groups),
        *(mean.alias(f"mean_{group}") for group, mean in means.items()),
        ratio(means["promo"], means["base"]).alias("ratio"),
        ratio(matched_sales, baseline_sales).alias("matched_ratio"),
    )


def regress_sales_on_customers(history: DataFrame) -> DataFrame:
    """Fit a per-store linear regression of open-day sales on customers, with Pearson's ``r``."""
    sales = F.col("sales")
    customers = F.col("customers")
    raw_slope = F.when(
        is_non_constant(sales), F.regr_slope(sales, customers)
    ).otherwise(0.0)
    slope = F.when(is_non_constant(customers), raw_slope)
    return (
        filter_trading_rows(history)
        .filter(customers.isNotNull())
        .groupBy("store_id")
        .agg(
            F.count("*").alias("n_rows"),
            slope.alias("slope"),
            (F.avg(sales) - slope * F.avg(customers)).alias("intercept"),
            pearson(customers, sales).alias("r"),
        )
    )


def compute_weekly_patterns(history: DataFrame) -> DataFrame:
    """Compute each store's ``pattern``: its seven weekday sales means, normalised to sum to 1.

    A store is included only if it has all seven means and their sum is positive.
    """
    means = [F.col("week")[weekday]["sales"] for weekday in range(1, len(WEEKDAYS) + 1)]
    week_total = sum(means[1:], means[0])
    return (
        _aggregate_by_weekday(history, sales=F.avg("sales"))
        .filter(week_total > 0)
        .select(
            "store_id", F.array(*(mean / week_total for mean in means)).alias("pattern")
        )
    )


def find_similar_stores(history: DataFrame, k: int = 5) -> DataFrame:
    """Find exactly ``k`` nearest neighbours of each store by weekly pattern, excluding itself."""
    return nearest_neighbours(
        compute_weekly_patterns(history), "store_id", "pattern", len(WEEKDAYS), k
    )


def cluster_by_weekly_pattern(history: DataFrame, k: int = 4) -> DataFrame:
    """Run k-means on weekly patterns, initialised from ``k`` quantiles of ``saturday_share``."""
    saturday_share = F.col("pattern")[WEEKDAYS.index("Saturday")]
    patterns = compute_weekly_patterns(history).withColumn(
        "saturday_share", saturday_share
    )
    numbered_patterns = number_rows(
        patterns, ["saturday_share", "store_id"], unique=True
    )
    features = materialize(numbered_patterns, "patterns")
    initial_cluster = F.floor((F.col("ordinal") - 1) * k / max(features.count(), 1))
    clustered = k_means(features, "pattern", len(WEEKDAYS), initial_cluster, k)
    return clustered.select("store_id", "cluster", "saturday_share", "distance")
