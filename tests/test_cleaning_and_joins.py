"""Tests for imputation, date parsing and joins."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, settings, tuples
from tests.tiny import jan
from tillbook.functions.dates import day_name, parse_date
from tillbook.operators.cleaning import impute_median
from tillbook.operators.joins import enrich, lookup
from tillbook.operators.skew import MAX_GROUP_ROWS_SETTING
from tillbook.preparation import inputs


def test_clean_horizon_fills_nulls_only_for_given_store(horizon):
    cleaned_df = inputs.clean_horizon(horizon, "store_2")
    assert [row.open for row in cleaned_df.collect()] == [1, None, 1, 0, 1]
    assert tuples(inputs.clean_horizon(cleaned_df, "store_2")) == tuples(cleaned_df)


@pytest.mark.parametrize(
    ("schema", "values", "filled"),
    [
        ("x int", [2, None, 3], [2.0, 2.5, 3.0]),
        ("x double", [1.0, float("nan"), None, 9.0, 2.0], [1.0, 2.0, 2.0, 9.0, 2.0]),
        ("x double", [None, float("nan")], [None, None]),
    ],
)
@pytest.mark.parametrize("max_group_rows", ["1", "100"])
def test_impute_median_fills_missing_values(
    spark, schema, values, filled, max_group_rows
):
    with settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows}):
        imputed_df = impute_median(make_df(spark, zip(values), schema), "x")
    assert_rows_equal(imputed_df, zip(filled))
    assert_rows_equal(impute_median(imputed_df, "x"), zip(filled))


def test_weekday_mode_imputation_is_idempotent(history, horizon):
    imputed_df = inputs.impute_open_by_weekday_mode(horizon, history)
    filled_df = imputed_df.filter("was_filled").select("store_id", "open")
    assert_rows_equal(filled_df, [("store_1", 1), ("store_2", 1)])
    reimputed_df = inputs.impute_open_by_weekday_mode(
        imputed_df.drop("was_filled"), history
    )
    assert_rows_equal(
        reimputed_df.drop("was_filled"), tuples(imputed_df.drop("was_filled"))
    )


def test_forecast_inputs_with_string_dates_are_parsed_cleaned_and_joined(
    history, horizon, stores
):
    string_date_dfs = (
        df.withColumn("date", F.col("date").cast("string")) for df in (history, horizon)
    )
    prepared_history, prepared_horizon = inputs.prepare_forecast_inputs(
        *string_date_dfs, stores, fill_store="store_2"
    )
    assert_rows_equal(prepared_history.select(*history.columns), tuples(history))
    assert_rows_equal(
        prepared_horizon.filter(F.col("date") == jan(9)).select(
            "store_id", "open", "competition_distance"
        ),
        [("store_1", 1, 100.0), ("store_2", 1, 202.5), ("store_3", 1, None)],
    )


def test_parse_date_is_idempotent_and_day_name_propagates_null(spark):
    parsed = parse_date(parse_date(F.col("day"), "dd.MM.yyyy"))
    days = make_df(spark, [("07.01.2024",), (None,)], "day string").repartition(1)
    assert_rows_equal(
        days.select(parsed, day_name(parsed)), [(jan(7), "Sunday"), (None, None)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_raises_on_malformed_date(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = make_df(spark, [("2023-02-30",)], "day string").select(
            parse_date(F.col("day"))
        )
        with pytest.raises(SparkRuntimeException, match="Malformed date: 2023-02-30"):
            parsed.collect()


def test_enrich_matches_null_keys_and_fans_out_on_duplicate_keys(spark):
    fact = make_df(spark, [(1, "a"), (2, None), (3, "z")], "n int, key string")
    dim = make_df(
        spark,
        [("a", 10, 0), ("a", 11, 0), (None, 12, 0)],
        "key string, n int, other int",
    )
    joined = enrich(fact, dim, "key", ["n"])
    assert joined.columns == ["n_x", "key", "n_y"]
    assert_rows_equal(
        joined, [(1, "a", 10), (1, "a", 11), (2, None, 12), (3, "z", None)]
    )


@pytest.mark.usefixtures("large_data_routes")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_handling_preserves_join_result(spark, how):
    keys = [1] * 200 + [None] * 100 + [5] * 100 + [2, 3, 4]
    lookup_rows = [(1, "x"), (1, "y"), (None, "n"), (2, "z"), (9, "unused")]
    matches = [
        (key, [name for lookup_key, name in lookup_rows if lookup_key == key])
        for key in keys
    ]
    expected = {
        "left": [(key, name) for key, names in matches for name in names or [None]],
        "inner": [(key, name) for key, names in matches for name in names],
        "left_semi": [(key,) for key, names in matches if names],
        "left_anti": [(key,) for key, names in matches if not names],
    }
    skewed_df = make_df(spark, zip(keys), "key int")
    lookup_df = make_df(spark, lookup_rows, "key bigint, name string")
    assert_rows_equal(lookup(skewed_df, lookup_df, ["key"], how), expected[how])


def test_lookup_rejects_full_outer_join(history, stores):
    with pytest.raises(ValueError, match="full"):
        lookup(history, stores, ["store_id"], "full")
