"""Tests for date continuity, group effects and trends against hand-computed results."""

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, tuples
from tests.tiny import jan
from tillbook.analysis import readiness
from tillbook.operators import continuity, effects
from tillbook.operators.reshape import reindex
from tillbook.schemas import STORE_DAY


def test_detects_gaps_within_each_store_date_range(history):
    report = continuity.continuity_report(history, *STORE_DAY)
    assert_rows_equal(
        report,
        [
            ("store_1", jan(1), jan(8), 8, 8, 0),
            ("store_10", jan(1), jan(3), 2, 3, 1),
            ("store_2", jan(1), jan(5), 3, 5, 2),
        ],
    )
    assert tuples(continuity.gap_distribution(report)) == [(0, 1), (1, 1), (2, 1)]
    assert tuples(continuity.gap_summary(report)) == [(3, 2, False)]
    stores_with_gaps = continuity.first_gapped_keys(report, "store_id")
    assert tuples(stores_with_gaps) == [(1, "store_10", 1), (2, "store_2", 2)]
    assert_rows_equal(
        continuity.missing_dates(history, *STORE_DAY),
        [("store_10", jan(2)), ("store_2", jan(3)), ("store_2", jan(4))],
    )


def test_panel_balance_counts_stores_with_max_row_count_as_complete(horizon):
    balance = continuity.panel_balance(horizon, *STORE_DAY).first()
    assert (balance.n_keys, balance.p25, balance.max, balance.n_complete) == (
        3,
        1.5,
        2.0,
        2,
    )


def test_rolling_mean_requires_full_seven_row_window(history):
    trend = effects.rolling_mean(
        effects.daily_totals(history, "date", "sales"), "date", "sales"
    )
    totals = [50, 220, 205, 80, 120, 110, 0, 1000]
    assert_rows_equal(
        trend, zip(map(jan, range(1, 9)), totals, [None] * 6 + [785 / 7, 1735 / 7])
    )


def test_rolling_mean_is_row_based_and_null_when_window_has_missing_value(spark):
    rows = [(1, 2.0), (5, 4.0), (6, float("nan")), (7, 1.0), (30, 2.0)]
    means = effects.rolling_mean(
        make_df(spark, rows, "t int, x double"), "t", "x", window=2
    )
    assert [row.rolling_2 for row in means.orderBy("t").collect()] == [
        None,
        3.0,
        None,
        None,
        1.5,
    ]


def test_weekday_profile_includes_days_without_data(history):
    profile = tuples(
        effects.weekday_profile(history, "date", "sales", F.col("open") == 1)
    )
    assert (profile[0][:2], profile[-1][:2]) == ((1, "Monday"), (7, "Sunday"))
    assert [mean for *_, mean in profile] == [525, 220 / 3, 205 / 3, 80, 90, 110, None]


def test_keeps_all_null_groups_and_drops_null_group_keys(spark):
    rows = [("a", 1), ("a", 4), ("b", None), ("c", 7), (None, 9)]
    df = make_df(spark, rows, "kind string, x int")
    assert_rows_equal(
        effects.group_effect(df, "kind", "x"),
        [
            ("a", 2.5, 2.5, 4.5**0.5, 2),
            ("b", None, None, None, 0),
            ("c", 7.0, 7.0, None, 1),
        ],
    )
    assert_rows_equal(
        effects.group_ranges(df, "kind", ["x"]),
        [("a", 1, 4, 2.5), ("b", None, None, None), ("c", 7, 7, 7.0)],
    )


def test_reindex_adds_missing_labels_and_drops_unlisted_labels(spark):
    df = make_df(spark, [("x", 1), ("y", 2)], "label string, n int")
    assert tuples(reindex(df, "label", ["z", "x"])) == [(1, "z", None), (2, "x", 1)]


def test_store_is_ready_and_aligned_only_when_all_checks_pass(history, horizon, stores):
    scorecard = readiness.build_quality_scorecard(history, horizon, stores)
    assert scorecard.filter("ready").isEmpty()
    filled_scorecard = readiness.build_quality_scorecard(
        history, horizon.fillna({"open": 1}), stores
    )
    assert tuples(filled_scorecard.filter("ready").select("store_id")) == [("store_1",)]
    alignment = readiness.check_horizon_alignment(history, horizon)
    assert_rows_equal(
        alignment.select("lead_days", "aligned"),
        [(1, True), (4, False), (None, False), (None, False)],
    )
