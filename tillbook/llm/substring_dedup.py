"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

Merging the BWTs of an entire corpus would require a full shuffle for every byte of comparison
depth. The work is instead partitioned into many small merges, such that all occurrences of a
substring are in the same merge:

1. Each window of ``min_bytes`` gets an anchor (minimizer): the minimum hash of its shorter
   substrings. Equal windows have equal anchors, so a window with a unique anchor is no duplicate.
2. Every other anchor picks one of the text chunks containing it as its home chunk. Consecutive
   windows with the same home are routed together as one passage.
3. Each task builds a shard from its passages for a merge, and shuffles only that shard's BWT.
4. Each merge interleaves its shards. Rows with a common prefix of ``min_bytes`` form an interval,
   in which all but the earliest occurrence are duplicates.

Hashes are used only for routing. The merge identifies duplicates by comparing the actual bytes.

A home too large for one merge is salted across several. Each merge emits its first occurrence of
every window, and only those enter the next iteration, anchored by a hash of the full window. A
home then has no more distinct windows than one chunk, so each further iteration removes
duplicates and the loop terminates.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.stats import total
from tillbook.llm import bwt
from tillbook.llm.arrays import indices, let, merge_runs, merge_spans
from tillbook.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    find_run_starts,
    iter_slices,
)
from tillbook.llm.documents import (
    KEY_TYPE,
    FactGetter,
    join_facts,
    document_key,
    text_or_empty,
)
from tillbook.llm.sieve import find_duplicate_records
from tillbook.llm.steps import Materializer, materialize_until_exit, working_tables
from tillbook.operators.joins import lookup_with_key_counts

_CHUNK_KEY = ["doc", "start"]
_RUNS_SCHEMA = "id long, version long, start int, first int, stop int"
_PASSAGE_TYPE = f"struct<doc:{KEY_TYPE},start:long,length:int,split:boolean>"
_SHARDS_SCHEMA = f"merge long, symbols binary, passages array<{_PASSAGE_TYPE}>"
_SEGMENTS_SCHEMA = f"doc {KEY_TYPE}, start long, stop long, data binary"

# A shorter anchor length yields fewer anchors, but more of them repeat by chance.
_ANCHOR_LENGTH_RATIO = 0.4
# These batch sizes keep each step's arrays in the CPU cache.
_HASH_BATCH_SIZE = 1 << 16
_SORT_BATCH_SIZE = 1 << 18
# Random odd integers: one per byte value, plus one multiplier per hash level.
_HASH_CODES = np.random.PCG64(0).random_raw(256 + 64).view(np.int64) | 1


def dedup_substrings(
    docs: DataFrame, min_bytes: int = 100, merge_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller id, or at a smaller offset in the same
    document. Text is treated as UTF-8. Matches may overlap but never cross documents, and are all
    evaluated against the original input. ``merge_bytes`` is the target size of one merge and does
    not affect the result.

    Returns every row with ``n_bytes``, the maximal ``removed_spans`` (zero-based ``start``,
    exclusive ``stop``), ``kept_bytes``, and ``text`` rebuilt from those bytes without any partially
    removed characters. Null or empty text has no bytes and is unchanged. Long texts are searched in
    full, in overlapping chunks. Invalid UTF-8 is read as U+FFFD. Null ids sort last, duplicate rows
    get the same result, other columns pass through, and empty input gives empty output; see
    ``documents``.
    """
    if not 0 < 2 * min_bytes <= merge_bytes:
        raise ValueError("min_bytes must be positive, and at most half of merge_bytes")
    chunks = _split_into_chunks(docs, min_bytes, merge_bytes // (2 * min_bytes))
    anchor_bytes = math.ceil(_ANCHOR_LENGTH_RATIO * min_bytes)
    duplicate_dfs = []
    with working_tables(docs.sparkSession, "substring-dedup") as materialize:
        while not duplicate_dfs or not chunks.isEmpty():
            candidates = materialize(
                _find_candidate_spans(chunks, min_bytes, anchor_bytes, materialize)
            )
            segments = materialize(
                _merged(
                    _extract_passages(chunks, candidates, merge_bytes, materialize),
                    min_bytes,
                )
            )
            duplicate_dfs.append(segments.filter(F.col("data").isNull()))
            chunks = segments.filter(F.col("data").isNotNull()).drop("stop")
            anchor_bytes = min_bytes
        spans = merge_spans(F.collect_list(F.struct("start", "stop")))
        by_document = reduce(DataFrame.unionByName, duplicate_dfs).groupBy("doc")
        removed_spans = materialize_until_exit(
            by_document.agg(spans.alias("spans")), "repeated-bytes"
        )
    return join_facts(docs, removed_spans, _deduplicated_columns)


def _utf8_bytes() -> Column:
    return F.make_valid_utf8(text_or_empty()).cast("binary")


def _split_into_chunks(
    docs: DataFrame, min_bytes: int, windows_per_chunk: int
) -> DataFrame:
    """Split texts into overlapping chunks so that each window belongs to exactly one chunk."""

    def split_bytes(data: Column) -> Column:
        def build_chunk(index: Column) -> Column:
            start = index * windows_per_chunk
            content = F.substring(
                data, (start + 1).cast("int"), windows_per_chunk + min_bytes - 1
            )
            return F.struct(start.alias("start"), content.alias("data"))

        return F.transform(
            indices(F.ceil((F.length(data) - min_bytes + 1) / windows_per_chunk)),
            build_chunk,
        )

    return docs.select(document_key(), "text").select(
        "doc", F.inline(let(_utf8_bytes(), split_bytes))
    )


def _find_candidate_spans(
    chunks: DataFrame, min_bytes: int, anchor_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return each chunk's candidate duplicate spans as ``first`` byte, ``length`` and ``home``."""

    def compute_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        slices = iter_slices(batch["data"], _HASH_BATCH_SIZE)
        return pa.concat_batches(
            [
                _compute_anchor_runs(batch[part], min_bytes, anchor_bytes)
                for part in slices
            ]
        )

    anchors = materialize(
        find_duplicate_records(chunks, "data", compute_anchors, _RUNS_SCHEMA)
    ).select(
        F.struct("id", "version").alias("doc"),
        F.col("start").cast("long"),
        "first",
        "stop",
        "key",
    )
    anchor_homes = materialize(
        anchors.groupBy("key").agg(
            F.count("*").alias("rows"), F.min(F.xxhash64(*_CHUNK_KEY)).alias("home")
        )
    )
    spans = merge_runs(
        F.collect_set(F.struct("first", "stop", "home")),
        lambda run, next_run: (next_run.first == run.stop)
        & (next_run.home == run.home),
        lambda run, last_run: F.struct(
            run.first.alias("first"),
            (last_run.stop - run.first + min_bytes - 1).alias("length"),
            run.home.alias("home"),
        ),
    )
    by_chunk = lookup_with_key_counts(anchors, anchor_homes, ["key"]).groupBy(
        _CHUNK_KEY
    )
    return by_chunk.agg(F.inline(spans))


def _compute_anchor_runs(
    chunks: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Return runs of windows sharing an anchor ``key``, ``marked`` if it repeats within the run."""
    data, offsets = flatten_to_bytes(chunks["data"])
    hashes = _sliding_window_reduce(
        _HASH_CODES[data],
        anchor_bytes,
        lambda a, b, level: a * _HASH_CODES[256 + level] + b,
    )
    min_hashes = _sliding_window_reduce(
        hashes, min_bytes - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
    )
    last_windows = offsets[1:] - min_bytes
    is_boundary = np.zeros(len(min_hashes) + 1, bool)
    is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[offsets[:-1]] = is_boundary[last_windows + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    # If the minimum hash is unchanged after the anchor leaves the window, the anchor occurs again.
    repeat_positions = np.flatnonzero(
        (hashes[: len(min_hashes)] == min_hashes) & ~is_boundary[1:]
    )
    has_repeat = np.diff(np.searchsorted(repeat_positions, boundaries)) > 0
    chunk_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_chunk = boundaries[:-1] <= last_windows[chunk_indices]
    starts, stops, chunk_indices = (
        boundaries[:-1][in_chunk],
        boundaries[1:][in_chunk],
        chunk_indices[in_chunk],
    )
    return pa.record_batch(
        {
            "key": min_hashes[starts],
            "marked": has_repeat[in_chunk],
            **{
                name: chunks["doc"].field(name).take(chunk_indices)
                for name in ("id", "version")
            },
            "start": chunks["start"].take(chunk_indices),
            "first": starts - offsets[chunk_indices],
            "stop": stops - offsets[chunk_indices],
        }
    )


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining progressively wider windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width.bit_length())
        current_width += step
    return values


def _extract_passages(
    chunks: DataFrame,
    candidates: DataFrame,
    merge_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Extract each candidate's bytes and assign its ``merge``; ``split`` flags a salted home."""
    home_sizes = materialize(
        candidates.groupBy("home").agg(
            F.count("*").alias("rows"), F.sum("length").alias("bytes")
        )
    )
    n_merges = 1 + home_sizes.agg(total(F.col("bytes"))).first()[0] // merge_bytes
    oversized_homes = home_sizes.filter(F.col("bytes") > merge_bytes)
    salt = F.pmod(
        F.xxhash64(*_CHUNK_KEY, "first"), F.ceil(F.col("bytes") / merge_bytes)
    )
    merge_id = (F.pmod("home", F.lit(n_merges)) + F.coalesce(salt, F.lit(0))) % n_merges
    routed = lookup_with_key_counts(
        candidates, oversized_homes, ["home"], "left"
    ).select(
        *_CHUNK_KEY,
        "first",
        "length",
        merge_id.alias("merge"),
        F.col("bytes").isNotNull().alias("split"),
    )
    doc_offset = (F.col("start") + F.col("first")).alias("start")
    return routed.join(
        chunks.dropDuplicates(_CHUNK_KEY).hint("merge"), _CHUNK_KEY
    ).select(
        "merge",
        F.substring("data", F.col("first") + 1, F.col("length")).alias("data"),
        F.struct("doc", doc_offset, "length", "split").alias("passage"),
    )


def _merged(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Return duplicate spans (null ``data``) and spans needing another pass (with ``data``)."""

    def build_shard_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("merge")
            yield from (
                _build_shards(sorted_batch[part])
                for part in iter_slices(sorted_batch["data"], _SORT_BATCH_SIZE)
            )

    def search_shards(shards: pa.Table) -> pa.Table:
        return _find_duplicate_segments(shards, min_bytes)

    shards = passages.mapInArrow(build_shard_batches, _SHARDS_SCHEMA)
    return shards.groupBy("merge").applyInArrow(search_shards, _SEGMENTS_SCHEMA)


def _build_shards(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Build one BWT shard for each run of passages assigned to the same merge."""
    run_starts = find_run_starts(passages["merge"].to_numpy())
    shards, passage_order = bwt.transform_shards(
        *flatten_to_bytes(passages["data"]), run_starts
    )
    offsets = np.append(run_starts, len(passages)).astype(np.int32)
    return pa.record_batch(
        {
            "merge": passages["merge"].take(run_starts),
            "symbols": to_binary_array(*shards),
            "passages": pa.ListArray.from_arrays(
                offsets, passages["passage"].take(passage_order)
            ),
        }
    )


def _find_duplicate_segments(table: pa.Table, min_bytes: int) -> pa.Table:
    """Merge the shards in ``table``; return duplicate segments and unresolved first occurrences."""
    shards = bwt.BwtShards(*flatten_to_bytes(table["symbols"].combine_chunks()))
    passages = table["passages"].combine_chunks().flatten()
    lengths, starts = (passages.field(name).to_numpy() for name in ("length", "start"))
    passage_offsets = lengths_to_offsets(lengths + 1)
    passage_indices = np.repeat(np.arange(len(passages)), lengths + 1)
    doc_offsets = (
        np.arange(passage_offsets[-1])
        + (starts - passage_offsets[:-1])[passage_indices]
    )

    lf_mapping = bwt.last_to_first(shards)
    suffix_positions = bwt.locate_suffixes(shards, lf_mapping, lengths)
    interleave, lcp = bwt.merge(shards, lf_mapping, min_bytes)

    # Order occurrences by document, then by byte offset. Texts are under 2 GB, so offsets fit.
    doc_keys = np.column_stack(
        [field.to_numpy() for field in passages.field("doc").flatten()]
    )
    document_rank = np.unique(doc_keys, axis=0, return_inverse=True)[1].ravel()
    occurrence_keys = (document_rank[passage_indices] << 32 | doc_offsets)[
        suffix_positions[interleave]
    ]
    interval_starts = np.flatnonzero(lcp < min_bytes)
    interval_sizes = np.diff(interval_starts, append=len(suffix_positions))
    earliest_keys = np.minimum.reduceat(occurrence_keys, interval_starts)
    is_duplicate = np.empty(len(suffix_positions), bool)
    is_duplicate[suffix_positions[interleave]] = occurrence_keys > np.repeat(
        earliest_keys, interval_sizes
    )

    is_window = doc_offsets + min_bytes <= (starts + lengths)[passage_indices]
    is_unresolved = (
        is_window
        & ~is_duplicate
        & passages.field("split").to_numpy(zero_copy_only=False)[passage_indices]
    )
    boundaries = find_run_starts(is_duplicate + 2 * is_unresolved)
    should_emit = (is_duplicate | is_unresolved)[boundaries[:-1]]
    segment_starts = boundaries[:-1][should_emit]
    segment_stops = boundaries[1:][should_emit] + min_bytes - 1
    text = bwt.invert_bwt(shards, suffix_positions)
    data = [
        None if is_duplicate[start] else text[start:stop].tobytes()
        for start, stop in zip(segment_starts, segment_stops)
    ]
    return pa.table(
        {
            "doc": passages.field("doc").take(passage_indices[segment_starts]),
            "start": doc_offsets[segment_starts],
            "stop": doc_offsets[segment_starts] + segment_stops - segment_starts,
            "data": pa.array(data, pa.binary()),
        }
    )


def _deduplicated_columns(fact: FactGetter) -> dict[str, Column]:
    spans = F.coalesce(fact("spans"), F.array())

    def extract_kept_parts(data: Column) -> Column:
        def slice_bytes(start: Column, stop: Column) -> Column:
            part = F.substring(
                data, (start + 1).cast("int"), (stop - start).cast("int")
            )
            return part.cast("string")

        starts = F.array_prepend(spans["stop"], F.lit(0).cast("long"))
        stops = F.array_append(spans["start"], F.length(data).cast("long"))
        return F.zip_with(starts, stops, slice_bytes)

    kept_parts = let(_utf8_bytes(), extract_kept_parts)
    valid_parts = F.transform(
        kept_parts, lambda part: F.btrim(F.make_valid_utf8(part), F.lit("\ufffd"))
    )
    return {
        "n_bytes": F.length(_utf8_bytes()).cast("long"),
        "removed_spans": spans,
        "kept_bytes": F.array_join(kept_parts, "").cast("binary"),
        "text": F.when(fact("spans").isNull(), F.col("text")).otherwise(
            F.array_join(valid_parts, "")
        ),
    }
