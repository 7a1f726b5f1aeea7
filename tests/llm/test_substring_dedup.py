import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    sorted_distinct_docs,
    random_text,
    results,
    read_sample_rows,
)
from tests.support import assert_rows_equal, sample_dir
from tillbook.llm import bwt, jobs
from tillbook.llm.batches import flatten_to_bytes
from tillbook.llm.substring_dedup import dedup_substrings

SHARDS = st.lists(
    st.lists(st.text("ab\x00é", min_size=1), min_size=1, max_size=4),
    min_size=1,
    max_size=4,
)


def brute_force(rows, min_bytes):
    """Return each document's ID, byte length, removed spans and remaining bytes."""
    seen, result_by_doc = set(), {}
    for doc_id, text in sorted_distinct_docs(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result_by_doc[doc_id, text] = (
            len(data),
            spans,
            bytes(b for b, m in zip(data, removal_mask) if not m),
        )
    return [(doc_id, *result_by_doc[doc_id, text]) for doc_id, text in rows]


def _collect_dedup_results(docs, **options):
    rows = results(
        dedup_substrings(docs, **options),
        "doc_id",
        "n_bytes",
        "removed_spans",
        "kept_bytes",
    )
    return [
        (i, n, [tuple(span.values()) for span in spans], kept_bytes)
        for i, n, spans, kept_bytes in rows
    ]


@settings(deadline=None)
@given(SHARDS, st.integers(1, 12))
def test_merging_shards_yields_suffix_order_and_lcp_array(texts, depth):
    passages = [text.encode() for shard in texts for text in shard]
    shard_offsets = np.cumsum([0, *map(len, texts[:-1])])
    shards, order = bwt.transform_shards(
        *flatten_to_bytes(pa.array(passages)), shard_offsets
    )
    ordered_passages = [passages[i] for i in order]
    lf_mapping = bwt.last_to_first(shards)
    positions = bwt.locate_suffixes(
        shards, lf_mapping, np.array([*map(len, ordered_passages)])
    )
    assert (
        bwt.invert_bwt(shards, positions).tobytes().split(b"\xff")[:-1]
        == ordered_passages
    )

    interleave, lcp = bwt.merge(shards, lf_mapping, depth)
    prefixes = [
        text[i : i + depth] for text in ordered_passages for i in range(len(text) + 1)
    ]
    merged = [prefixes[position] for position in positions[interleave]]
    assert merged == sorted(prefixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_dedup_matches_brute_force_on_edge_cases(spark):
    shared_text = random_text("shared", 60)
    long_text = random_text("long", 30_000)
    rows = [
        (1, None),
        (2, ""),
        (-3, "x" * 100),
        (4, "x" * 99),
        (5, "y" * 101),
        *[(6, f"{random_text(6, 20)} {shared_text}")] * 2,
        (None, f"{shared_text} {random_text(7, 20)}"),
        (8, f"{long_text} {shared_text} {long_text[5_000:20_000]}"),
        (9, "z" * 60),
        (10, "z" * 60),
        (11, "z" * 100),
        (12, "ab" * 4_000),
    ]
    assert_rows_equal(
        _collect_dedup_results(documents(spark, rows)), brute_force(rows, 100)
    )


@pytest.mark.usefixtures("large_data_routes")
def test_substring_too_frequent_for_one_merge_is_kept_exactly_once(spark):
    rng = random.Random(0)
    padding = ["".join(rng.choices("abé", k=9)) for _ in range(300)]
    rows = [(i, f"{padding[i]} all too common {padding[-i]}") for i in range(150)]
    assert_rows_equal(
        _collect_dedup_results(documents(spark, rows), min_bytes=10, merge_bytes=600),
        brute_force(rows, 10),
    )


def test_drops_partial_utf8_character_from_text(spark):
    docs = documents(spark, [(1, "abcé"), (2, "-abcè!"), (3, None)])
    actual = results(dedup_substrings(docs, min_bytes=4), "text", "kept_bytes")
    assert_rows_equal(
        actual, [("abcé", "abcé".encode()), ("-!", b"-\xa8!"), (None, b"")]
    )


def test_empty_input_returns_no_rows(spark):
    assert not _collect_dedup_results(documents(spark, []))


def test_job_counts_and_hashes_match_brute_force(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(rows, 100)
    ]
    assert any(row[2] for row in expected)
    assert_rows_equal(
        jobs.deduplicated_substrings(spark, sample_dir("sf0.001")), expected
    )
