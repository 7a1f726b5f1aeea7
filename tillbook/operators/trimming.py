"""Iteratively remove outliers from each group using the IQR rule until none remain."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null, nan_to_null
from tillbook.functions.stats import IQR_MULTIPLIER, fences
from tillbook.operators.joins import lookup
from tillbook.operators.quantiles import summarise
from tillbook.operators.reshape import stack
from tillbook.operators.skew import hot_key_condition
from tillbook.sources.scratch import materialize

_TRIM_RESULT_SCHEMA = "n_values bigint, n_rounds int, n_kept bigint, first int, last int, mean_kept double"


def trim_outliers(df: DataFrame, key: str, column: str) -> DataFrame:
    """Trim outliers per key and return summary statistics for the remaining values.

    ``n_values`` is the count before trimming, and ``n_rounds`` counts rounds that removed values.

    The input is first aggregated to value counts. Keys with few distinct values are trimmed to
    convergence within a single task, while larger keys take one distributed pass per round.
    """
    value_counts = materialize(
        df.select(key, nan_to_null(df, column).alias("value"))
        .where(all_not_null(key, "value"))
        .groupBy(key, "value")
        .agg(F.count("*").alias("copies")),
        "value-counts",
    )
    is_hot = hot_key_condition(value_counts, [key])
    small_group_stats = _trim_in_tasks(value_counts.where(~is_hot), key)
    return stack([small_group_stats, *_trim_in_passes(value_counts.where(is_hot), key)])


def _trim_in_passes(value_counts: DataFrame, key: str) -> Iterator[DataFrame]:
    """Run distributed trimming passes, yielding results for the keys that converge in each."""
    group_sizes = value_counts.groupBy(key).agg(F.sum("copies").alias("n_values"))
    lower_bound, upper_bound = fences(F.col("p25"), F.col("p75"))
    has_converged = (F.col("min") >= lower_bound) & (F.col("max") <= upper_bound)
    for n_rounds in count():
        if value_counts.isEmpty():
            return
        group_stats = materialize(
            summarise(value_counts, [key], "value", weight="copies"), "boxes"
        )
        yield group_sizes.join(group_stats.where(has_converged), key).select(
            key,
            "n_values",
            F.lit(n_rounds).alias("n_rounds"),
            F.col("count").alias("n_kept"),
            *(F.col(name).alias(f"{name}_kept") for name in ("min", "max", "mean")),
        )
        joined = lookup(
            value_counts,
            group_stats.where(~has_converged).select(key, "p25", "p75"),
            [key],
            "inner",
        )
        inliers = joined.where(F.col("value").between(lower_bound, upper_bound)).select(
            *value_counts.columns
        )
        value_counts = materialize(inliers, "value-counts")


def _trim_in_tasks(value_counts: DataFrame, key: str) -> DataFrame:
    @F.pandas_udf(_TRIM_RESULT_SCHEMA)
    def trim(values: pd.Series, copies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_trim_sorted, values, copies))

    sorted_value_counts = F.sort_array(F.collect_list(F.struct("value", "copies")))
    values = F.col("cells.value")
    return (
        value_counts.groupBy(key)
        .agg(sorted_value_counts.alias("cells"))
        .withColumn("outcome", trim(values, F.col("cells.copies")))
        .select(
            key,
            "outcome.n_values",
            "outcome.n_rounds",
            "outcome.n_kept",
            values[F.col("outcome.first")].alias("min_kept"),
            values[F.col("outcome.last")].alias("max_kept"),
            "outcome.mean_kept",
        )
    )


def _trim_sorted(values: np.ndarray, copies: np.ndarray) -> dict[str, float]:
    """Trim outliers from sorted distinct ``values`` whose frequencies are given by ``copies``.

    In the result, ``first`` and ``last`` are the inclusive index bounds of the remaining values.
    """
    values = values.astype(float)
    inliers = slice(0, len(values))
    for n_rounds in count():
        cumulative_counts = np.cumsum(copies[inliers])
        positions = np.array([0.25, 0.75]) * (cumulative_counts[-1] - 1)
        lower = values[inliers][
            np.searchsorted(cumulative_counts, np.floor(positions), side="right")
        ]
        upper = values[inliers][
            np.searchsorted(cumulative_counts, np.ceil(positions), side="right")
        ]
        q1, q3 = lower + (positions % 1) * (upper - lower)
        margin = IQR_MULTIPLIER * (q3 - q1)
        n_below = np.sum(values[inliers] < q1 - margin)
        n_above = np.sum(values[inliers] > q3 + margin)
        if n_below + n_above == 0:
            return {
                "n_values": copies.sum(),
                "n_rounds": n_rounds,
                "n_kept": cumulative_counts[-1],
                "first": inliers.start,
                "last": inliers.stop - 1,
                "mean_kept": np.average(values[inliers], weights=copies[inliers]),
            }
        inliers = slice(inliers.start + n_below, inliers.stop - n_above)
