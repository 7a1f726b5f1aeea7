"""Approximate aggregations that scan the input once and shuffle only fixed-size sketches.

Sketches are built per shard of the input partitions and then merged, so that no task has to merge
one sketch from every partition of a large table.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import explode_records, make_struct
from tillbook.functions.missing import all_not_null, named, nan_to_null

Rollup = Callable[[Column], Sequence[Column]]

_NUM_SHARDS = 256
# Rank error of 0.02% at 99% confidence.
_KLL_SIZE = 16_384
# Standard error of 0.8%.
_HLL_PRECISION = 14
# Counts are off by at most 0.1% of the number of values.
_TRACKED_ITEMS = 2_000


def _with_shard_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_shard", F.spark_partition_id() % _NUM_SHARDS)


def _explode_periods(sketches: DataFrame, periods: Rollup) -> DataFrame:
    return sketches.withColumn("period", F.explode(F.array(*periods(F.col("_grain")))))


def approx_quantiles(
    df: DataFrame, grain: Column, periods: Rollup, column: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of an integer column using KLL sketches.

    Returns the exact ``n_values`` and an ``estimate`` per ``period`` and ``percent``. Sketches are
    built per ``grain``, and ``periods`` maps each grain value to the periods it rolls up to.
    """
    values = df.filter(F.col(column).isNotNull()).select(grain.alias("_grain"), column)
    sketches = (
        _with_shard_id(values)
        .groupBy("_grain", "_shard")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_bigint(column, _KLL_SIZE).alias("sketch"),
        )
    )
    ranks = F.lit([percent / 100 for percent in percents])
    estimates = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch", _KLL_SIZE), ranks
    )
    merged = (
        _explode_periods(sketches, periods)
        .groupBy("period")
        .agg(F.sum("n").alias("n"), estimates.alias("estimates"))
    )
    quantile_structs = (
        make_struct(
            percent=percent, n_values=F.col("n"), estimate=F.col("estimates")[index]
        )
        for index, percent in enumerate(percents)
    )
    return merged.select("period", explode_records(quantile_structs))


def approx_distinct_counts(
    df: DataFrame, grain: Column, periods: Rollup, metrics: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact ``n_rows`` and HyperLogLog distinct count estimates per ``period``.

    ``metrics`` maps each output name to the columns whose distinct combinations are counted.
    Combinations containing a null are skipped. See ``approx_quantiles`` for ``grain`` and
    ``periods``.
    """
    hashes = (
        F.when(all_not_null(*cols), F.xxhash64(*cols)).alias(name)
        for name, cols in metrics.items()
    )
    sketches = (
        _with_shard_id(df.select(grain.alias("_grain"), *hashes))
        .groupBy("_grain", "_shard")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.hll_sketch_agg(name, _HLL_PRECISION).alias(name) for name in metrics),
        )
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in metrics
    )
    grouped = _explode_periods(sketches, periods).groupBy("period")
    return grouped.agg(F.sum("n_rows").alias("n_rows"), *estimates)


def approx_frequent_values(
    df: DataFrame, cols: Sequence[str], min_share: float
) -> DataFrame:
    """Return each column's frequent values, cast to strings.

    A value is frequent if its ``estimate`` is at least ``min_share`` of the column's ``n_values``.
    """
    if min_share < 2 / _TRACKED_ITEMS:
        raise ValueError(
            f"Shares below {2 / _TRACKED_ITEMS} are within the error of the sketch"
        )
    max_items = F.lit(_TRACKED_ITEMS)

    def build_sketch(name: str) -> Column:
        value = nan_to_null(df, name)
        sketch = F.call_function("approx_top_k_accumulate", value, max_items)
        return make_struct(n=F.count(value), items=sketch).alias(name)

    def merge_sketches(name: str) -> Column:
        sketch = F.call_function(
            "approx_top_k_combine", named(name)["items"], max_items
        )
        top_k = F.call_function("approx_top_k_estimate", sketch, max_items)
        return make_struct(
            column_name=name,
            n_values=F.sum(named(name)["n"]),
            top=top_k.cast("array<struct<value: string, estimate: bigint>>"),
        )

    return (
        _with_shard_id(df.select(*map(named, cols)))
        .groupBy("_shard")
        .agg(*map(build_sketch, cols))
        # Unlike a global aggregate, grouping by a constant yields no row if there are no sketches.
        .groupBy(F.lit(True))
        .agg(F.array(*map(merge_sketches, cols)).alias("columns"))
        .select(F.inline("columns"))
        .select("column_name", "n_values", F.inline("top"))
        .filter(
            all_not_null("value") & (F.col("estimate") >= min_share * F.col("n_values"))
        )
        .select("column_name", "value", "n_values", "estimate")
    )
