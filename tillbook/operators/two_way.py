"""Multiplicative decomposition of a positive measure into series levels and date factors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import constant
from tillbook.sources.scratch import materialize


def level_and_date_effects(
    df: DataFrame, key: str, date: str, measure: str, n_iterations: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Fit ``measure = level * factor``; return ``n_rows`` and ``effect`` per key and per date.

    Uses iterative proportional fitting with factors initialized to 1. Each iteration scales the
    levels to match the key totals, then the factors to match the date totals. The ``key``,
    ``date`` and ``measure`` columns must not contain nulls.

    Rows are first grouped into one array of dates per key. Each iteration is then a single scan
    aggregated by date, and only the factors (one per distinct date) carry over to the next.
    """
    if n_iterations < 1:
        raise ValueError("At least one sweep is needed")
    day = F.unix_date(date).alias("day")
    measure_sum = F.sum(F.col(measure).cast("double"))
    date_totals = sorted(df.groupBy(day).agg(measure_sum).collect())
    days = constant([epoch_day for epoch_day, _ in date_totals], "array<int>")
    totals = constant([total for _, total in date_totals], "array<double>")
    # The date lookup has at most one row per calendar day, so it is small enough to broadcast.
    indexed_days = F.posexplode(days).alias("slot", "day")
    date_lookup = df.sparkSession.range(1, numPartitions=1).select(indexed_days)
    series = materialize(
        df.groupBy(key, day)
        .agg(F.count("*").alias("n"), measure_sum.alias("total"))
        .join(F.broadcast(date_lookup), "day")
        .groupBy(key)
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("total").alias("total"),
            F.collect_list(F.struct("slot", "n")).alias("cells"),
        ),
        "series",
    )
    date_index = F.col("slot")

    def estimate_factors(level: Column) -> DataFrame:
        factor = totals[date_index] / F.sum(F.col("n") * F.col("level"))
        return (
            series.select(level.alias("level"), "cells")
            .select("level", F.inline("cells"))
            .groupBy(date_index)
            .agg(F.sum("n").alias("n_rows"), factor.alias("effect"))
        )

    level = F.col("total") / F.col("n_rows")
    for _ in range(n_iterations - 1):
        level = _estimate_level(
            [row.effect for row in sorted(estimate_factors(level).collect())]
        )
    date_effects = estimate_factors(level).select(
        F.date_from_unix_date(days[date_index]).alias(date), "n_rows", "effect"
    )
    return series.select(key, "n_rows", level.alias("effect")), date_effects


def _estimate_level(factors: list[float]) -> Column:
    def add_exposure(acc: Column, day_count: Column) -> Column:
        return (
            acc + day_count["n"] * constant(factors, "array<double>")[day_count["slot"]]
        )

    return F.col("total") / F.aggregate("cells", F.lit(0.0), add_exposure)
