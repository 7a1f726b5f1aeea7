"""Detect and salt hot keys, whose groups are too large for a single task.

Detection affects only the execution strategy, never the result, so a sample is sufficient.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tillbook.functions.missing import named

MAX_GROUP_ROWS_SETTING = "spark.tillbook.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Expected number of sampled rows for a group exactly at the row limit.
_SAMPLES_AT_ROW_LIMIT = 200
_MAX_LISTED = 100_000
_MAX_INLINED_KEYS = 1_000
# Target rows per task, as a multiple of the group row limit.
_GROUPS_PER_TASK = 10


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should sort or join."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which limits how many tasks a large group can use."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to keep tasks small for ``n_rows`` rows.

    Spark sizes partitions by compressed bytes, a poor proxy for the memory needed to sort narrow
    or exploded rows, and it never creates more partitions than the session is configured for.
    """
    spark = rows.sparkSession
    required_partitions = 1 + n_rows // (_GROUPS_PER_TASK * max_group_rows(spark))
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return rows.repartition(max(required_partitions, parallelism), *keys)


def fingerprint(keys: Sequence[Column | str]) -> Column:
    """Return a 64-bit hash of the key columns."""
    return F.xxhash64(*keys)


def row_fingerprint(df: DataFrame) -> Column:
    """Return a 64-bit hash over all columns of ``df``."""
    nested_cols = {
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    }
    values = [
        named(name).cast("string") if name in nested_cols else named(name)
        for name in df.columns
    ]
    # The hash skips nulls, so add null flags to distinguish (1, null) from (null, 1).
    return fingerprint([*values, *(value.isNull() for value in values)])


def estimate_group_sizes(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Estimate ``rows`` per ``fingerprint`` from a sample large enough to detect hot keys."""
    sample_rate = min(1.0, _SAMPLES_AT_ROW_LIMIT / max_group_rows(rows.sparkSession))
    sample = rows.select(fingerprint(keys).alias("fingerprint")).sample(
        fraction=sample_rate, seed=0
    )
    return sample.groupBy("fingerprint").agg((F.count("*") / sample_rate).alias("rows"))


@dataclass(frozen=True)
class SaltingPlan:
    """Salt bucket counts: ``listed`` holds them by fingerprint, and ``unlisted`` is the default."""

    listed: DataFrame
    unlisted: int

    def with_lots(
        self, df: DataFrame, keys: Sequence[Column | str], name: str
    ) -> DataFrame:
        """Add column ``name`` with the number of salt buckets for each row's key."""
        hot_keys_df = F.broadcast(self.listed.toDF("_hot_key", name))
        joined = df.join(
            hot_keys_df, fingerprint(keys) == F.col("_hot_key"), "left"
        ).drop("_hot_key")
        return joined.withColumn(name, F.coalesce(name, F.lit(self.unlisted)))


def plan_salting(sizes: DataFrame) -> SaltingPlan | None:
    """Allocate salt buckets by size to groups above the row limit, or return None if none are.

    ``sizes`` has the columns ``fingerprint`` and ``rows``. The hot key list is broadcast, so its
    size is capped. If it reaches the cap, all unlisted groups use the smallest listed bucket count.
    """
    spark = sizes.sparkSession
    row_limit = max_group_rows(spark)
    n_buckets = F.least(
        F.ceil(F.col("rows") / row_limit), F.lit(shuffle_partitions(spark))
    ).cast("int")
    hot_keys_df = sizes.filter(F.col("rows") > row_limit).select(
        "fingerprint", n_buckets.alias("lots")
    )
    top_keys = hot_keys_df.orderBy(F.desc("lots")).limit(_MAX_LISTED).toArrow()
    if not top_keys.num_rows:
        return None
    default_buckets = (
        top_keys["lots"][-1].as_py() if top_keys.num_rows == _MAX_LISTED else 1
    )
    # Deduplicate by fingerprint so that a hash collision cannot make a row match two entries.
    bucket_counts = top_keys.group_by("fingerprint").aggregate([("lots", "max")])
    return SaltingPlan(
        spark.createDataFrame(bucket_counts.select(["fingerprint", "lots_max"])),
        default_buckets,
    )


def hot_key_condition(rows: DataFrame, by: Sequence[str]) -> Column:
    """Build a predicate on the ``by`` columns that matches every group above the row limit.

    If there are too many hot keys to inline, the predicate matches all groups.
    """
    hot_keys_df = estimate_group_sizes(rows, by).filter(
        F.col("rows") > max_group_rows(rows.sparkSession)
    )
    hot_hashes = [
        row.fingerprint
        for row in hot_keys_df.orderBy("fingerprint").take(_MAX_INLINED_KEYS)
    ]
    if len(hot_hashes) == _MAX_INLINED_KEYS:
        return F.lit(True)
    return fingerprint(by).isin(hot_hashes) if hot_hashes else F.lit(False)


def salt_hot_rows(
    rows: DataFrame, is_hot: Column, n_buckets: Column | int, name: str
) -> DataFrame:
    """Add salt column ``name``: a value in ``[0, n_buckets)`` for hot rows, and 0 for the rest.

    The salt is derived from row position, so even identical rows are spread across buckets. Each
    task sorts its hot rows first, so a retry assigns the same salts even if its input order
    changes. Streaming DataFrames cannot be sorted, so their identical rows can get different salts
    only in different partitions.
    """
    row_hash = F.when(is_hot, row_fingerprint(rows))
    if rows.isStreaming:
        salt_hash = F.hash(row_hash, F.spark_partition_id())
    else:
        rows = rows.sortWithinPartitions(row_hash)
        salt_hash = F.hash(F.monotonically_increasing_id())
    return rows.withColumn(
        name, F.when(is_hot, F.pmod(salt_hash, F.lit(n_buckets))).otherwise(0)
    )
