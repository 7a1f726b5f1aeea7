"""Test Bloom filter splitting and duplicate detection that avoid a full shuffle."""

from datetime import timedelta

import pytest

from tests.support import assert_rows_equal, make_df, rows_moved, settings, tuples
from tests.tiny import jan
from tillbook.operators import sifting
from tillbook.operators.quality import find_duplicate_days


@pytest.mark.parametrize(
    ("words", "most"), [(1 << 20, 700), (2, 20_001)], ids=["roomy", "full"]
)
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sifting, "_MAX_WORDS", words)
    rows = [(None,), *((n,) for n in range(20_000))]
    target_keys = rows[::50]
    splits = sifting.split_by_bloom_filter(
        make_df(spark, rows, "key int"), make_df(spark, target_keys, "key int"), ["key"]
    )
    candidates, unmatched = map(tuples, splits)
    assert_rows_equal(candidates + unmatched, rows)
    assert set(target_keys) <= set(candidates) and len(candidates) <= most


def test_find_duplicate_days_avoids_full_shuffle_above_broadcast_threshold(spark):
    rows = [
        (store, jan(1) + timedelta(n), 1) for store in range(50) for n in range(300)
    ]
    rows += [(store, jan(9), 2) for store in range(50)]
    rows += (
        [(0, jan(2), 1)] * 2
        + [(None, jan(2), 1)] * 4
        + [(1, None, 1)] * 2
        + [(2, None, 1)]
    )
    panel = make_df(spark, rows, "store int, date date, sales int")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}), rows_moved(
        spark
    ) as metrics:
        actual = tuples(find_duplicate_days(panel, "store", "date"))
    exact_duplicates = [
        (0, jan(2), 3, 1, ""),
        (None, jan(2), 4, 1, ""),
        (1, None, 2, 1, ""),
    ]
    assert_rows_equal(
        actual,
        [*exact_duplicates, *((store, jan(9), 2, 2, "sales") for store in range(50))],
    )
    assert metrics["shuffled"] < len(rows) / 10
