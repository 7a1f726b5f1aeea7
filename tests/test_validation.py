"""Test the shuffle, broadcast and sort costs of validating and publishing a large history."""

from collections import Counter
from datetime import timedelta

from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_df,
    rows_moved,
    settings,
    tuples,
)
from tests.tiny import jan
from tillbook.operators.joins import lookup
from tillbook.operators.skew import MAX_GROUP_ROWS_SETTING
from tillbook.preparation.validation import publish_validated
from tillbook.schemas import HISTORY_SCHEMA, STORES_SCHEMA
from tillbook.sources.csv_files import csv_scan


def test_only_duplicate_store_days_are_shuffled(spark, tmp_path):
    def make_row(store, day_offset, sales=5):
        return f"store_{store}", jan(1) + timedelta(day_offset), sales, 1, 1, 0, "0", 0

    rows = [make_row(store, n) for store in range(100) for n in range(300)]
    rows += (
        [make_row(store, 8, sales=6) for store in range(100)]
        + [make_row(0, 1)] * 120
        + [make_row(0, 8)]
    )
    history = make_df(spark, rows, HISTORY_SCHEMA)
    stores = make_df(
        spark, [(f"store_{n}", "a", "a", 1.0) for n in range(100)], STORES_SCHEMA
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        MAX_GROUP_ROWS_SETTING: "50",
    }
    with settings(spark, low_threshold_conf), rows_moved(spark) as metrics:
        validated = publish_validated(history, stores, str(tmp_path))
    verdict_counts = Counter(
        verdict for (verdict,) in tuples(validated.select("verdict"))
    )
    assert verdict_counts == {"published": 29_900, "conflict": 200, "copy": 121}
    assert metrics["shuffled"] < len(rows) / 5


def test_lookup_does_not_broadcast_table_far_above_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in get_executed_plan(
            lookup(spark.range(20_000), spark.range(50), ["id"])
        )


def test_csv_header_detection_avoids_sort(spark, tmp_path, monkeypatch):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("\nb,a\n4,3\n")
    plans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def record_plan_and_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", record_plan_and_collect)
    assert_rows_equal(csv_scan(spark, str(tmp_path)).select("a", "b"), [(1, 2), (3, 4)])
    assert plans and not any("Sort" in plan for plan in plans)
