"""The set of word n-grams of a text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tillbook.llm.batches import (
    to_list_array,
    map_slices,
    lengths_to_offsets,
    split_words,
)

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: Column, width: int) -> Column:
    """The sorted, distinct 64-bit hashes of all runs of ``width`` words, with A-Z in lower case.

    A text with fewer words has them all as its one shingle, and a text without words has none.
    """
    return map_slices(text, lambda texts: shingle_sets(texts, width), "array<long>")


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """What ``shingle_set`` does inside a task."""
    words = split_words(pc.ascii_lower(texts))
    spellings = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashed = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    counts = np.bincount(words.owners, minlength=len(texts))

    # Zeros after each text keep its shingles from reaching into the next one.
    places = np.arange(len(words.codes)) + (width - 1) * words.owners
    spaced = np.zeros(len(places) + (width - 1) * (len(texts) + 1), np.uint64)
    spaced[places] = hashed[words.codes]
    mixed = np.zeros(len(spaced) - width + 1, np.uint64)
    for step in range(width):
        mixed = (mixed + spaced[step : step + len(mixed)]) * _MULTIPLIER
        mixed ^= mixed >> 32

    per_text = np.maximum(counts - width + 1, counts > 0)
    opens = (
        np.arange(len(places))
        < (lengths_to_offsets(counts)[:-1] + per_text)[words.owners]
    )
    shingles = mixed[places[opens]].view(np.int64)
    owners = words.owners[opens]
    for start, stop in pairwise(lengths_to_offsets(per_text).tolist()):
        shingles[start:stop].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return to_list_array(shingles[new], owners[new], len(texts))
