"""Pearson correlations over pairwise complete rows. The result is null unless both columns vary."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import stats
from tillbook.functions.labels import explode_records, make_struct
from tillbook.functions.missing import nan_to_null
from tillbook.operators.joins import null_safe_join
from tillbook.operators.reshape import aggregate_to_rows, stack

Pair = tuple[str, str]


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return a single row with the Pearson correlation ``r`` of two columns."""
    return df.agg(stats.pearson(nan_to_null(df, x), nan_to_null(df, y)).alias("r"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``col_x``, ``col_y`` and ``r`` for each ordered pair of ``cols`` in a single scan."""
    upper_triangle = (
        make_struct(
            col_x=x, col_y=y, r=stats.pearson(nan_to_null(df, x), nan_to_null(df, y))
        )
        for x, y in combinations_with_replacement(cols, 2)
    )
    return _symmetrize(aggregate_to_rows(df, upper_triangle))


def correlation_ranking(matrix: DataFrame, target: str) -> DataFrame:
    """Rank correlations with ``target`` by signed ``r`` descending, ``target`` first on ties."""
    target_first = F.col("column_name") != target
    # Round so that floating-point differences caused by summation order count as ties.
    rank_window = Window.orderBy(
        F.round("r", 12).desc_nulls_last(), target_first, "column_name"
    )
    return (
        matrix.filter(F.col("col_x") == target)
        .select(F.col("col_y").alias("column_name"), "r")
        .withColumn("ordinal", F.row_number().over(rank_window))
    )


def _symmetrize(upper_triangle: DataFrame) -> DataFrame:
    x, y = F.col("col_x"), F.col("col_y")
    ordered_pairs = F.array_distinct(
        F.array(make_struct(col_x=x, col_y=y), make_struct(col_x=y, col_y=x))
    )
    return upper_triangle.select(F.inline(ordered_pairs), "r")


def joined_correlation_matrix(
    fact: DataFrame, dim: DataFrame, on: str, cols: Sequence[str]
) -> DataFrame:
    """Compute ``correlation_matrix`` for ``enrich(fact, dim, on)``; see ``joined_correlations``."""
    return _symmetrize(
        joined_correlations(fact, dim, on, list(combinations_with_replacement(cols, 2)))
    )


def joined_correlations(
    fact: DataFrame, dim: DataFrame, on: str, pairs: Sequence[Pair]
) -> DataFrame:
    """Compute ``r`` for each column pair over ``fact`` left-joined to ``dim``.

    To avoid a row-level join, each side is pre-aggregated to moments per join key and null pattern.
    A joined group represents the cross product of its two sides' rows, so its weight is the product
    of their row counts and the covariance between the sides is zero within the group.
    """
    cols = list(dict.fromkeys(name for pair in pairs for name in pair))
    covariance_pairs = list(dict.fromkeys([*pairs, *((name, name) for name in cols)]))

    def aggregate_moments(
        df: DataFrame, side_cols: Sequence[str], count_col: str
    ) -> DataFrame:
        return _merge_moments(
            _to_initial_moments(df, on, side_cols), [on], side_cols, covariance_pairs
        ).withColumnRenamed("_n", count_col)

    joined = null_safe_join(
        aggregate_moments(
            fact, [name for name in cols if name in fact.columns], "_rows"
        ),
        aggregate_moments(
            dim, [name for name in cols if name not in fact.columns], "_matches"
        ),
        [on],
    )
    group_size = F.col("_rows").cast("double") * F.coalesce("_matches", F.lit(1))
    merged = _merge_moments(
        joined.withColumn("_size", group_size), ["_size"], cols, covariance_pairs
    )

    weight = F.col("_n") * F.col("_size")
    moments = merged.select(
        weight.alias("weight"), explode_records(_pair_moments(*pair) for pair in pairs)
    )
    labels = explode_records(make_struct(col_x=x, col_y=y) for x, y in pairs)
    all_pairs = fact.sparkSession.range(1, numPartitions=1).select(labels)
    complete = moments.filter(F.col("x.mean").isNotNull() & F.col("y.mean").isNotNull())
    return _weighted_correlations(stack([complete, all_pairs]))


def _covariance_name(x: str, y: str) -> str:
    return f"_cov({x},{y})"


def _to_initial_moments(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Treat each row as a group of one, using its values as the mean, minimum and maximum."""
    moment_cols = (
        nan_to_null(df, name).alias(f"{prefix}{name}")
        for name in cols
        for prefix in ("", "_min_", "_max_")
    )
    return df.select(key, *moment_cols)


def _merge_moments(
    moments: DataFrame,
    by: Sequence[str],
    cols: Sequence[str],
    covariance_pairs: Sequence[Pair],
) -> DataFrame:
    """Merge the moments of equally weighted groups with the same ``by`` keys and null pattern."""

    def merge_covariance(x: str, y: str) -> Column:
        name = _covariance_name(x, y)
        between_cov = F.covar_pop(x, y)
        return (
            between_cov + F.avg(name) if name in moments.columns else between_cov
        ).alias(name)

    null_flags = {f"_lacks_{name}": F.col(name).isNull() for name in cols}
    return (
        moments.withColumns(null_flags)
        .groupBy(*by, *null_flags)
        .agg(
            F.count("*").alias("_n"),
            *(F.avg(name).cast("double").alias(name) for name in cols),
            *(F.min(f"_min_{name}").alias(f"_min_{name}") for name in cols),
            *(F.max(f"_max_{name}").alias(f"_max_{name}") for name in cols),
            *(
                merge_covariance(x, y)
                for x, y in covariance_pairs
                if x in cols and y in cols
            ),
        )
        .drop(*null_flags)
    )


def _pair_moments(x: str, y: str) -> Column:
    def build_column_stats(name: str) -> Column:
        return make_struct(
            mean=F.col(name),
            variance=F.col(_covariance_name(name, name)),
            min=F.col(f"_min_{name}").cast("double"),
            max=F.col(f"_max_{name}").cast("double"),
        )

    return make_struct(
        col_x=x,
        col_y=y,
        x=build_column_stats(x),
        y=build_column_stats(y),
        covariance=F.col(_covariance_name(x, y)),
    )


def _weighted_correlations(moments: DataFrame) -> DataFrame:
    """Compute ``r`` from each pair's few groups, summing within- and between-group covariance."""
    weight = F.col("weight")
    pair_window = Window.partitionBy("col_x", "col_y")

    def centre_mean(side: str) -> Column:
        mean = F.col(f"{side}.mean")
        return mean - F.sum(weight * mean).over(pair_window) / F.sum(weight).over(
            pair_window
        )

    def sum_comoments(within_cov: str, left_delta: str, right_delta: str) -> Column:
        return F.sum(
            weight * (F.col(within_cov) + F.col(left_delta) * F.col(right_delta))
        )

    r = stats.correlation(
        sum_comoments("covariance", "dx", "dy"),
        sum_comoments("x.variance", "dx", "dx"),
        sum_comoments("y.variance", "dy", "dy"),
    )
    both_vary = (F.min("x.min") < F.max("x.max")) & (F.min("y.min") < F.max("y.max"))
    return (
        moments.withColumns({"dx": centre_mean("x"), "dy": centre_mean("y")})
        .groupBy("col_x", "col_y")
        .agg(F.when(both_vary, r).alias("r"))
    )
