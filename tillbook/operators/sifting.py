"""Prefilter rows by key with a Bloom filter, without shuffling them.

The filter has a bounded size, and each key sets a few bits in one 64-bit word. There are no false
negatives. The false positive rate is about 1 in 200 and rises once there are several million keys,
so an exact check must follow.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import fingerprint
from tillbook.sources.scratch import materialize

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 20
# The six hash bits at each of these offsets select one bit to set in the key's word.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``keys`` may be in ``keys_df`` and definite non-matches.

    Matching is null-safe, and the keys must have the same types on both sides. ``keys_df`` is
    eagerly scanned twice, and each returned DataFrame scans ``rows``.
    """
    key_hash = F.col("_hash")
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(
        key_hash, F.lit(min(1 + keys_df.count() // _KEYS_PER_WORD, _MAX_WORDS))
    )
    bit_positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    bitmask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    rows, keys_df = (
        df.withColumn("_hash", fingerprint(keys)) for df in (rows, keys_df)
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined = rows.join(
        F.broadcast(materialize(bloom_filter, "sieve")),
        word_index == F.col("_word"),
        "left",
    )
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    temp_cols = "_hash", "_word", "_bits"
    return joined.filter(might_match).drop(*temp_cols), joined.filter(
        ~might_match
    ).drop(*temp_cols)
