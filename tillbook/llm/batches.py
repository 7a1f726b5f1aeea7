"""Helpers for processing Arrow batches with NumPy, in slices that bound per-task memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_SIZE = 1 << 20


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list array into whole-row slices of about ``size`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy()
    starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def map_slices(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of ``column`` in an Arrow UDF. It must return one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (func(batch[row_slice]) for row_slice in iter_slices(batch))

    # Mark the UDF nondeterministic so that Catalyst does not duplicate the expensive call in
    # every filter that uses its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes (zero-copy) and row offsets of a null-free string array."""
    binary = texts.cast(pa.large_binary())
    _, raw_offsets, data = binary.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` by row index into ``n_rows`` lists, preserving order within each list."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, values[np.argsort(row_indices, kind="stable")]
    )


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order.

    ``codes`` holds each word's index in ``vocabulary``, and ``owners`` its source row index.
    """

    codes: np.ndarray
    owners: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    row_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return Words(
        encoded.indices.to_numpy()[non_empty],
        row_indices[non_empty],
        encoded.dictionary,
    )
