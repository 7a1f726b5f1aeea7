"""Bitmap encoding for sets of dates.

Dates are bucketed into 64-day blocks, each stored as a ``bigint`` with one bit per day.
``bit_or`` partially aggregates the bitmaps before the shuffle and ignores duplicates, so a series
shuffles only about a dozen values regardless of its row count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_DAYS = 64


def day_block_index(date: Column | str) -> Column:
    """Return the index of the block containing ``date``."""
    return F.shiftright(F.unix_date(date), 6)


def day_bit(date: Column | str) -> Column:
    """Return the single-bit mask for ``date`` within its block."""
    bit_position = F.unix_date(date).bitwiseAND(BLOCK_DAYS - 1)
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def day_bitmap_agg(date: Column | str, condition: Column | None = None) -> Column:
    """Aggregate the dates of rows matching ``condition`` into a bitmap, within a single block."""
    bit = day_bit(date)
    return F.coalesce(
        F.bit_or(bit if condition is None else F.when(condition, bit)), F.lit(0)
    )


def bitmap_difference(left: Column, right: Column) -> Column:
    """Return a bitmap of the days set in ``left`` but not in ``right``."""
    return left.bitwiseAND(F.bitwise_not(right))


def bitmap_to_dates(block: Column, bitmap: Column) -> Column:
    """Decode a bitmap into a sorted array of dates."""
    # Only scan the positions from the lowest to the highest set bit.
    bit_string = F.bin(bitmap)
    highest_bit = F.length(bit_string) - 1
    lowest_bit = F.length(F.substring_index(bit_string, "1", -1))
    set_bits = F.filter(
        F.sequence(lowest_bit, highest_bit), lambda i: F.getbit(bitmap, i) == 1
    )
    return F.transform(
        set_bits, lambda i: F.date_from_unix_date(block * BLOCK_DAYS + i)
    )


def bitmap_to_date_ranges(block: Column, bitmap: Column) -> Column:
    """Decode a bitmap into contiguous (``first``, ``last``) date ranges, clipped to the block."""
    starts = bitmap_to_dates(block, bitmap_difference(bitmap, F.shiftleft(bitmap, 1)))
    ends = bitmap_to_dates(
        block, bitmap_difference(bitmap, F.shiftrightunsigned(bitmap, 1))
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last"))
    )
