"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them by refining their interleave.

A shard is a sequence of UTF-8 passages, each followed by an end marker. Its rows are its sorted
suffixes, and its BWT holds the symbol preceding each suffix. The merge follows Holt and McMillan,
"Merging of multi-string BWTs with applications" (2014). Longest common prefix (LCP) lengths are
derived from the merge passes, as in Egidi and Manzini, "Lightweight BWT and LCP merging via the
Gap algorithm" (2017).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillbook.llm.batches import lengths_to_offsets, ranges, find_run_starts

# UTF-8 has no byte above 0xF4, so byte values can be shifted up to reserve two end markers.
_SHARD_END, _PASSAGE_END, _BYTE_SHIFT = 0, 1, 2
# Number of symbols that fit in one sort key alongside the shard id.
_SYMBOLS_PER_KEY = 5


class BwtShards(NamedTuple):
    """The concatenated BWTs of several shards, with their boundaries in ``offsets``."""

    symbols: np.ndarray
    offsets: np.ndarray


def transform_shards(
    data: np.ndarray, offsets: np.ndarray, shard_starts: np.ndarray
) -> tuple[BwtShards, np.ndarray]:
    """Compute the BWT of each shard of consecutive passages.

    ``offsets`` delimits the passages in ``data``, and ``shard_starts`` holds the index of each
    shard's first passage. Also returns the passage indices sorted by end marker row, which is the
    order that ``locate_suffixes`` expects.
    """
    text = np.insert(data + _BYTE_SHIFT, offsets[1:], _PASSAGE_END)
    passage_starts = offsets + np.arange(len(offsets))
    bounds = np.append(passage_starts[shard_starts], len(text))
    text[bounds[1:] - 1] = _SHARD_END
    suffixes = _build_suffix_arrays(
        text, np.repeat(np.arange(len(shard_starts)), np.diff(bounds))
    )
    passage_ends = suffixes[text[suffixes] < _BYTE_SHIFT]
    symbols = np.maximum(text[suffixes - 1], _PASSAGE_END)
    return (
        BwtShards(symbols, bounds),
        np.searchsorted(passage_starts, passage_ends, "right") - 1,
    )


def _build_suffix_arrays(text: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
    """Build each shard's suffix array by prefix doubling, re-sorting only the tied suffixes."""
    size = len(text)
    padded = np.append(text, np.zeros(_SYMBOLS_PER_KEY, np.uint8))
    keys = shard_ids
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << 8 | padded[offset : offset + size]
    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        run_starts = find_run_starts(keys[order])
        run_lengths = np.diff(run_starts, append=len(tied))
        rank[suffixes[tied]] = np.repeat(tied[run_starts], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = rank[suffixes[tied]] * size + rank[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes


def last_to_first(shards: BwtShards) -> np.ndarray:
    """Compute the per-shard LF mapping from each row to the row starting one symbol earlier."""
    lf_mapping = np.empty(len(shards.symbols), np.int64)
    for start, stop in pairwise(shards.offsets.tolist()):
        symbol_order = np.argsort(shards.symbols[start:stop], kind="stable")
        lf_mapping[start + symbol_order] = np.arange(start, stop)
    return lf_mapping


def merge(
    shards: BwtShards, lf_mapping: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of all shards so that they are sorted by their first ``depth`` bytes.

    Returns the sorted rows and each row's LCP length with the previous row, capped at ``depth``.

    Suffixes are never compared directly. Rows with the same prefix so far form a block. Each pass
    stably sorts the rows by BWT symbol and applies the LF mapping, which extends the sorted prefix
    by one symbol. A block splits where its rows were mapped from different source blocks, and the
    pass number is the LCP length at that boundary. Only blocks that have just split can cause
    further splits, so the next pass skips all others.
    """
    n_rows = len(shards.symbols)
    interleave = np.arange(n_rows)
    lcp = np.full(n_rows, depth, np.min_scalar_type(depth))
    # A block's id is its start position in the interleave.
    row_to_block = np.zeros(n_rows, np.int64)
    # The first pass groups rows by the symbol itself, treating every end marker as unique.
    rows = np.arange(n_rows)
    source_blocks = np.where(
        shards.symbols == _PASSAGE_END, rows - n_rows, shards.symbols
    )
    for prefix_length in range(depth):
        symbol_order = np.argsort(shards.symbols[rows], kind="stable")
        rows = lf_mapping[rows[symbol_order]]
        blocks = row_to_block[rows]
        starts = find_run_starts(blocks)
        sizes = np.diff(starts, append=len(rows))
        positions = ranges(blocks[starts], sizes)
        interleave[positions] = rows
        is_boundary = np.zeros(len(rows), bool)
        (
            is_boundary[find_run_starts(source_blocks[symbol_order])],
            is_boundary[starts],
        ) = (True, False)
        lcp[positions[is_boundary]] = prefix_length
        source_blocks = np.maximum.accumulate(np.where(is_boundary, positions, blocks))
        row_to_block[rows] = source_blocks
        was_split = np.repeat(
            source_blocks[starts + sizes - 1] != source_blocks[starts], sizes
        )
        active = was_split & (shards.symbols[rows] != _PASSAGE_END)
        rows = rows[active]
        source_blocks = source_blocks[active]
    lcp[0] = 0
    return interleave, lcp


def locate_suffixes(
    shards: BwtShards, lf_mapping: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each row's suffix position in the concatenated passages, including end markers.

    Traverses all passages at once, following the LF mapping backwards from their end markers.
    """
    longest_first = np.argsort(-lengths)
    rows = np.sort(lf_mapping[shards.symbols == _PASSAGE_END])[longest_first]
    passage_ends = (lengths_to_offsets(lengths + 1)[1:] - 1)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max() + 1), "right"
    )
    positions = np.empty(len(lf_mapping), np.int64)
    for step, n_active in enumerate(active_counts.tolist()):
        positions[rows[:n_active]] = passage_ends[:n_active] - step
        rows = lf_mapping[rows[:n_active]]
    return positions


def invert_bwt(shards: BwtShards, suffix_positions: np.ndarray) -> np.ndarray:
    """Reconstruct the passage bytes in the layout used by ``locate_suffixes``."""
    text = np.empty(len(suffix_positions), np.uint8)
    text[suffix_positions - 1] = shards.symbols - _BYTE_SHIFT
    return text
