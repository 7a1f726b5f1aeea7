"""Compare key sets across tables. Null is treated as a regular key value."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import explode_records, make_struct
from tillbook.functions.missing import named, nan_to_null
from tillbook.operators.reshape import aggregate_to_rows, union_by_dataset


def _presence_flag(name: str) -> Column:
    return named(f"in_{name}")


def key_presence(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return each distinct key with an ``in_<name>`` flag per table, using a single shuffle."""
    tagged = union_by_dataset(
        tables, lambda df: df.select(nan_to_null(df, key).alias(key))
    )
    flags = (F.bool_or(F.col("dataset") == name).alias(f"in_{name}") for name in tables)
    return tagged.groupBy(key).agg(*flags)


def key_set_sizes(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return each table's distinct key count as ``n_keys``."""
    sizes = (
        make_struct(dataset=name, n_keys=F.count_if(_presence_flag(name)))
        for name in tables
    )
    return aggregate_to_rows(key_presence(tables, key), sizes)


def key_sets_equal(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return an ``is_equal`` flag for each pair of tables, true if their key sets match."""
    comparisons = (
        make_struct(
            left_name=left,
            right_name=right,
            is_equal=F.count_if(_presence_flag(left) != _presence_flag(right)) == 0,
        )
        for left, right in combinations(tables, 2)
    )
    return aggregate_to_rows(key_presence(tables, key), comparisons)


def key_differences(
    tables: Mapping[str, DataFrame], key: str, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the keys ``present_in`` each pair's first table but ``absent_from`` its second."""
    comparisons = (
        make_struct(
            present_in=left,
            absent_from=right,
            _differs=_presence_flag(left) & ~_presence_flag(right),
        )
        for left, right in pairs
    )
    compared = key_presence(tables, key).select(explode_records(comparisons), key)
    return compared.filter("_differs").drop("_differs")
