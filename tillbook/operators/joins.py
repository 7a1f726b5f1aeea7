"""Null-safe joins that handle data skew by spreading hot keys across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.stats import total
from tillbook.operators.reshape import stack
from tillbook.operators.sifting import split_by_bloom_filter
from tillbook.operators.skew import (
    SaltingPlan,
    fingerprint,
    max_group_rows,
    plan_salting,
    estimate_group_sizes,
    salt_hot_rows,
    shuffle_partitions,
)

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

_SALT = "_salt"
_NUM_SALTS = "_lots"
# Spark's broadcast threshold ignores the cost of the avoided shuffle. A table up to this multiple
# of it is still cheaper to broadcast, given at least ``_ROWS_PER_ENTRY`` input rows per table row.
_BROADCAST_TOLERANCE_FACTOR = 8
_ROWS_PER_ENTRY = 100


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join on same-named keys, keeping the left key columns. Assumes few rows per key."""
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows``, handling key skew on either side.

    ``table`` is sized eagerly, so materialize it first if it is expensive to compute, or pass an
    earlier ``fits_broadcast`` result as ``small``. If it is within Spark's broadcast threshold, it
    is broadcast and ``rows`` is not shuffled. The same applies up to eight times the threshold if
    there are at least 100 input rows per table row. Otherwise hot keys are detected by sampling
    and salted according to their size, and only their rows in ``table`` are replicated per salt.
    A stream cannot be sampled, so it requires ``keys_like``: a static DataFrame with the same
    hot keys.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    sample_source = rows if keys_like is None else keys_like
    if small is None:
        small = fits_broadcast(table, None if rows.isStreaming else sample_source)
    if small:
        return null_safe_join(rows, F.broadcast(table), on, how)
    join_keys = _cast_join_keys(rows, on)
    sizes = estimate_group_sizes(sample_source, join_keys)
    # Each row fans out to every match for its key, so also salt keys that are hot in ``table``.
    max_rows = max_group_rows(rows.sparkSession)
    hot_table_keys = estimate_group_sizes(table, join_keys).filter(
        F.col("rows") > max_rows
    )
    max_salt_sizes = hot_table_keys.withColumn(
        "rows", F.lit(max_rows * shuffle_partitions(rows.sparkSession))
    )
    rows, table, on = salt_join_inputs(
        rows, table, on, plan_salting(sizes.unionByName(max_salt_sizes))
    )
    return null_safe_join(rows, table.hint("merge"), on, how).drop(_SALT)


def sparse_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a ``lookup`` on materialized ``rows`` with a low match rate.

    A Bloom filter keeps almost all unmatched rows out of the shuffle.
    """
    if fits_broadcast(table):
        return lookup(rows, table, on, how, small=True)
    candidates, unmatched = split_by_bloom_filter(
        rows, table, _cast_join_keys(rows, on)
    )
    joined = lookup(candidates, table, on, how, small=False)
    return stack([joined, unmatched]) if how in ("left", "left_anti") else joined


def lookup_with_key_counts(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup``, using precomputed counts instead of sampling. Keys must be non-null.

    The ``rows`` column of ``sizes`` (default: ``table``) holds each key's output row count and is
    read eagerly. Spark decides whether a materialized ``table`` is small enough to broadcast.
    """
    key_counts = table if sizes is None else sizes
    salting_plan = plan_salting(
        key_counts.select(fingerprint(on).alias("fingerprint"), "rows")
    )
    rows, table, on = salt_join_inputs(rows, table, on, salting_plan)
    return rows.join(table, on, how).drop(_SALT)


def fits_broadcast(table: DataFrame, rows: DataFrame | None = None) -> bool:
    """Return whether ``table`` is small enough to broadcast, based on its size as text.

    Spark's own estimate accounts for neither compression nor ``explode``. ``rows`` is the side
    that would otherwise be shuffled; it is counted only when the result depends on it.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    if threshold < 0:
        return False
    size_expr = total(F.octet_length(F.struct("*").cast("string")))
    size_bytes, num_entries = table.agg(size_expr, F.count("*")).first()
    if (
        rows is not None
        and threshold < size_bytes <= _BROADCAST_TOLERANCE_FACTOR * threshold
    ):
        return rows.count() >= _ROWS_PER_ENTRY * num_entries
    return size_bytes <= threshold


def _cast_join_keys(rows: DataFrame, on: Sequence[str]) -> list[Column]:
    """Cast keys to their types in ``rows``, as equal values of different types hash differently."""
    return [F.col(key).try_cast(rows.schema[key].dataType) for key in on]


def salt_join_inputs(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salting_plan: SaltingPlan | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt ``rows``, replicate ``table`` per salt, and return both along with the join keys."""
    if salting_plan is None:
        return rows, table, list(on)
    join_keys = _cast_join_keys(rows, on)
    num_salts = F.col(_NUM_SALTS)
    salted = salt_hot_rows(
        salting_plan.with_lots(rows, join_keys, _NUM_SALTS),
        num_salts > 1,
        num_salts,
        _SALT,
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = salting_plan.with_lots(table, join_keys, _NUM_SALTS).withColumn(
        _SALT, all_salts
    )
    return salted.drop(_NUM_SALTS), replicated.drop(_NUM_SALTS), [*on, _SALT]


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    cols: Sequence[str] | None = None,
    join: Join = lookup,
) -> DataFrame:
    """Left-join the columns ``cols`` of ``dim`` (default: all) to ``fact``.

    Unmatched rows get nulls, and duplicate keys in ``dim`` fan out the matching rows. Column names
    present on both sides get the suffix ``_x`` in ``fact`` and ``_y`` in ``dim``.
    """
    attributes = [
        name for name in (dim.columns if cols is None else cols) if name != on
    ]
    shared_cols = [name for name in attributes if name in fact.columns]
    return join(
        fact.withColumnsRenamed({name: f"{name}_x" for name in shared_cols}),
        dim.select(on, *attributes).withColumnsRenamed(
            {name: f"{name}_y" for name in shared_cols}
        ),
        [on],
    )
