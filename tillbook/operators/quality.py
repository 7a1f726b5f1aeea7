"""Data quality checks for missing values, duplicates and rule violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.day_blocks import (
    day_block_index,
    bitmap_to_dates,
    day_bit,
    day_bitmap_agg,
    bitmap_difference,
)
from tillbook.functions.labels import explode_records, make_struct
from tillbook.functions.missing import is_distinct_from, nan_to_null
from tillbook.functions.stats import total, is_non_constant
from tillbook.operators.joins import enrich, lookup, null_safe_join
from tillbook.operators.profile import null_counts
from tillbook.operators.reshape import (
    aggregate_to_rows,
    union_by_dataset,
    concat_columns,
    stack,
)
from tillbook.operators.sifting import split_by_bloom_filter
from tillbook.sources.scratch import materialize


def rows_with_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null or NaN."""
    return df.filter(nan_to_null(df, column).isNull())


def missing_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing values per table and column, omitting columns that have none."""
    return union_by_dataset(tables, null_counts).filter(F.col("null_count") > 0)


def column_availability(df: DataFrame, column: str) -> DataFrame:
    """Return one row with ``n_missing`` for ``column`` and the total ``n_rows``."""
    missing_count = F.count_if(nan_to_null(df, column).isNull())
    return df.agg(missing_count.alias("n_missing"), F.count("*").alias("n_rows"))


def cleaning_audit(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Count missing values per table and column, before and after cleaning."""
    snapshots = {"missing_before": before, "missing_after": after}
    counts = stack(
        union_by_dataset(tables, null_counts).withColumnRenamed("null_count", count_col)
        for count_col, tables in snapshots.items()
    )
    return counts.groupBy("dataset", "column_name").agg(
        *(F.max(c).alias(c) for c in snapshots)
    )


def _copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``keys`` with its row count in ``_copies``."""
    key_cols = (nan_to_null(df, key).alias(key) for key in keys)
    return df.groupBy(*key_cols).agg(F.count("*").alias("_copies"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``n_duplicates``, the number of rows beyond the first per key.

    Missing values compare as equal.
    """
    return _copies(df, keys).agg(total(F.col("_copies") - 1).alias("n_duplicates"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return one row with ``n_duplicates``, counting identical rows beyond the first of each."""
    return duplicate_keys(df, df.columns)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report ``n_rows``, distinct ``n_versions`` and ``differing`` columns per duplicated key.

    Duplicated keys are found first so that only their rows need to be compared.
    """
    dup_keys_df = _copies(df, keys).filter(F.col("_copies") > 1).select(*keys)
    return _count_versions_per_key(
        lookup(df, materialize(dup_keys_df, "repeated-keys"), keys, "left_semi"), keys
    )


def find_duplicate_days(df: DataFrame, key: str, date: str) -> DataFrame:
    """Compute ``repeated_keys`` for a daily panel, shuffling only the candidate rows."""
    candidates_df, _ = split_duplicate_day_candidates(df, key, date)
    return _count_versions_per_key(candidates_df, [key, date])


def split_duplicate_day_candidates(
    df: DataFrame, key: str, date: str
) -> tuple[DataFrame, DataFrame]:
    """Split a daily panel into possible (key, date) duplicates and rows known to be unique.

    Only bitmaps are shuffled. A day with two rows is set in the OR of its block's bits, but not in
    their XOR. If such days do not account for all of a block's extra rows, every day in the block
    is a candidate.
    """
    even_count_days = bitmap_difference(day_bitmap_agg(date), F.bit_xor(day_bit(date)))
    extra_rows = F.count("*") - F.bit_count(day_bitmap_agg(date))
    candidate_days = F.when(
        extra_rows == F.bit_count(even_count_days), even_count_days
    ).otherwise(day_bitmap_agg(date))
    block = F.col("_block")
    day_bitmap = F.col("_days")
    blocks = df.groupBy(key, day_block_index(date).alias("_block")).agg(
        candidate_days.alias("_days")
    )
    candidate_blocks = materialize(
        blocks.filter((day_bitmap != 0) | block.isNull()), "suspect-days"
    )
    # Rows with a null date set no bit, so a null block represents the null date.
    dates = F.explode_outer(
        F.when(block.isNotNull(), bitmap_to_dates(block, day_bitmap))
    )
    return split_by_bloom_filter(
        df, candidate_blocks.select(key, dates.alias(date)), [key, date]
    )


def _count_versions_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    def has_conflict(name: str) -> Column:
        return is_non_constant(F.col(name)) | F.count(name).between(1, F.count("*") - 1)

    differing_cols = [
        F.when(has_conflict(name), name) for name in df.columns if name not in keys
    ]
    return (
        _copies(df, df.columns)
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.concat_ws(",", *differing_cols).alias("differing"),
        )
        .filter(F.col("n_rows") > 1)
    )


def quality_summary(df: DataFrame, key: str) -> DataFrame:
    """Return one row with distinct ``n_keys``, total ``null_cells`` and ``n_duplicates``.

    Null counts as one distinct key.
    """
    return concat_columns(
        _copies(df, [key]).agg(F.count("*").alias("n_keys")),
        null_counts(df).agg(total("null_count").alias("null_cells")),
        duplicate_rows(df),
    )


def rule_violations(
    df: DataFrame, condition: Column, cols: Sequence[str], expected: object = 0
) -> DataFrame:
    """Count ``n_violations`` per column among the rows matching ``condition``.

    A violation is a value that is missing or differs from ``expected``.
    """
    return aggregate_to_rows(
        df.filter(condition),
        (
            make_struct(
                column_name=name,
                n_violations=F.count_if(is_distinct_from(F.col(name), expected)),
            )
            for name in cols
        ),
    )


def join_audit(
    before: DataFrame, after: DataFrame, weight: str | None = None
) -> DataFrame:
    """Report ``ordinal``, ``is_new`` and ``null_count`` for each column of a joined table.

    Each row also carries the row and column counts before and after the join. ``weight`` names a
    column in both tables that holds the number of rows each row represents.
    """
    row_weight = F.lit(1) if weight is None else F.col(weight)
    before_cols, after_cols = (
        [name for name in df.columns if name != weight] for df in (before, after)
    )
    null_count_exprs = (
        total(F.when(nan_to_null(after, name).isNull(), row_weight))
        for name in after_cols
    )
    counts = concat_columns(
        before.agg(total(row_weight).alias("rows_before")),
        after.agg(
            total(row_weight).alias("rows_after"),
            F.array(*null_count_exprs).alias("nulls"),
        ),
    )
    column_stats = (
        make_struct(
            column_name=name,
            ordinal=index + 1,
            is_new=name not in before_cols,
            null_count=F.col("nulls")[index],
        )
        for index, name in enumerate(after_cols)
    )
    return counts.select(
        explode_records(column_stats),
        "rows_before",
        F.lit(len(before_cols)).alias("columns_before"),
        "rows_after",
        F.lit(len(after_cols)).alias("columns_after"),
    )


def enrich_audit(fact: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Compute the ``join_audit`` of ``enrich(fact, dim, on)`` without running the full join.

    The audit depends only on which values are missing, so each side is first aggregated to a row
    count per join key and null pattern.
    """

    def count_null_patterns(df: DataFrame, weight: str) -> DataFrame:
        group_cols = (
            (
                name
                if name == on
                else F.when(nan_to_null(df, name).isNotNull(), True).alias(name)
            )
            for name in df.columns
        )
        return df.groupBy(*group_cols).agg(F.count("*").alias(weight))

    fact_patterns = count_null_patterns(fact, "_rows")
    joined = enrich(
        fact_patterns, count_null_patterns(dim, "_matches"), on, join=null_safe_join
    )
    row_count = F.col("_rows") * F.coalesce("_matches", F.lit(1))
    return join_audit(
        fact_patterns, joined.withColumn("_rows", row_count).drop("_matches"), "_rows"
    )
