"""Test profiling, data quality and key set operators against hand-calculated results."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, tuples
from tests.tiny import jan
from tillbook.operators import key_sets, profile, quality
from tillbook.operators.joins import enrich
from tillbook.schemas import MEASURES, STORE_DAY

NAN = float("nan")


def test_shape_and_missing_values(history, stores):
    assert tuples(profile.table_shape(history)) == [(15, 8)]
    assert_rows_equal(
        quality.missing_report({"history": history, "stores": stores}),
        [
            ("history", "sales", 1),
            ("history", "state_holiday", 1),
            ("stores", "competition_distance", 1),
        ],
    )


def test_nan_is_missing_and_empty_string_is_not(spark):
    df = make_df(
        spark, [("", NAN), ("NA", None), (None, 2.0), ("", 1.0)], "t string, x double"
    )
    assert_rows_equal(profile.null_counts(df), [("t", 1), ("x", 2)])
    assert tuples(profile.distinct_count(df, "x")) == [(2,)]
    assert tuples(profile.column_range(df, "x")) == [(1.0, 2.0)]
    assert tuples(quality.column_availability(df, "x")) == [(2, 4)]
    assert tuples(quality.duplicate_keys(df, ["x"])) == [(1,)]
    assert quality.rows_with_null(df, "x").count() == 2


def test_supports_special_characters_in_column_names(spark):
    df = make_df(spark, [(1, "x"), (1, "x"), (None, "y")], "a int, b string").toDF(
        "a.b", "c `d`"
    )
    assert_rows_equal(profile.null_counts(df), [("a.b", 1), ("c `d`", 0)])
    assert tuples(quality.duplicate_rows(df)) == [(1,)]
    assert tuples(profile.describe_categorical(df)) == [("c `d`", 3, 2, "x", 2)]


def test_quartiles_interpolate(spark):
    df = make_df(
        spark, [(n, None, 0.1) for n in (4, 1, 3, 2)], "n int, absent int, level double"
    )
    assert_rows_equal(
        profile.describe_numeric(df),
        [
            ("n", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
            ("absent", 0, *[None] * 7),
            ("level", 4, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ],
    )


def test_describe_numeric_requires_numeric_column(history):
    with pytest.raises(ValueError, match="no column"):
        profile.describe_numeric(history.select("store_id"))


def test_frequency_ties_are_broken_by_ascending_value(spark):
    df = make_df(
        spark, [("b",), ("a",), (None,), ("b",), ("a",), (None,), ("c",)], "code string"
    )
    assert tuples(profile.describe_categorical(df)) == [("code", 5, 3, "a", 2)]
    ranked = profile.rank_by_frequency(profile.value_counts(df, ["code"], dropna=False))
    assert_rows_equal(
        ranked.drop("column_name"),
        [("a", 2, 1), ("b", 2, 2), (None, 2, 3), ("c", 1, 4)],
    )


def test_percentages_round_half_to_even(spark):
    counts = {"a": 23, "b": 49, "c": 88}
    df = make_df(
        spark, [(code,) for code, n in counts.items() for _ in range(n)], "code string"
    )
    percentages = profile.value_shares(df, ["code"], scale=100, digits=2).select(
        "value", "shown"
    )
    assert dict(tuples(percentages)) == {"a": 14.38, "b": 30.62, "c": 55.0}


def test_category_levels_are_encoded_in_lexicographic_order(history):
    assert_rows_equal(
        profile.category_levels(history, ["store_id", "state_holiday"]).drop(
            "column_name"
        ),
        [("store_1", 0), ("store_10", 1), ("store_2", 2), ("0", 0), ("a", 1)],
    )


def test_duplicate_counts_exclude_first_occurrence(history, horizon):
    assert tuples(quality.duplicate_rows(history)) == [(1,)]
    assert tuples(quality.duplicate_keys(history, STORE_DAY)) == [(2,)]
    assert tuples(quality.duplicate_rows(horizon)) == [(0,)]
    assert tuples(quality.duplicate_rows(horizon.union(horizon))) == [(5,)]
    assert tuples(quality.quality_summary(history, "store_id")) == [(3, 2, 1)]
    assert_rows_equal(
        quality.repeated_keys(history, STORE_DAY),
        [("store_2", jan(2), 2, 1, ""), ("store_10", jan(3), 2, 2, "sales")],
    )


def test_null_sales_on_closed_day_count_as_violation(history):
    violations = quality.rule_violations(history, F.col("open") == 0, MEASURES)
    assert_rows_equal(violations, [("sales", 2), ("customers", 0)])


def test_key_sets_of_equal_size_can_differ(history, horizon, stores):
    tables = {"past": history, "plan": horizon, "list": stores, "again": history}
    assert_rows_equal(
        key_sets.key_set_sizes(tables, "store_id"), [(name, 3) for name in tables]
    )
    equal_pairs = key_sets.key_sets_equal(tables, "store_id").filter("is_equal")
    assert tuples(equal_pairs) == [("past", "again", True)]
    pairs = [("past", "list"), ("plan", "list"), ("list", "past")]
    assert_rows_equal(
        key_sets.key_differences(tables, "store_id", pairs),
        [
            ("past", "list", "store_10"),
            ("plan", "list", "store_3"),
            ("list", "past", "store_4"),
        ],
    )


def test_enrich_audit_matches_join_audit(history, stores):
    stores_with_duplicate = stores.union(stores.filter("store_id = 'store_2'"))
    audit = quality.join_audit(
        history, enrich(history, stores_with_duplicate, "store_id")
    )
    assert tuples(audit)[-1] == ("competition_distance", 11, True, 11, 15, 8, 19, 11)
    assert_rows_equal(
        quality.enrich_audit(history, stores_with_duplicate, "store_id"), tuples(audit)
    )
