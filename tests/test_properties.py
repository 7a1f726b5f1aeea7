"""Property-based tests comparing operators with Python reference implementations."""

import csv
from datetime import date, timedelta

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import csv_line
from tests.support import assert_rows_equal, make_df, tuples
from tillbook.functions.csv_text import split_record, unquote
from tillbook.operators.continuity import missing_dates
from tillbook.operators.distribution import histogram
from tillbook.operators.ordering import number_rows
from tillbook.operators.quantiles import summarise

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)

keys = st.sampled_from("abc")
integer_values = (
    st.integers(-5, 5) | st.integers(-(10**9), 10**9) | st.integers(10**6, 10**6 + 50)
)


@fast_settings
@given(
    st.lists(
        st.tuples(keys, integer_values, st.integers(1, 4)), min_size=20, max_size=80
    )
)
def test_both_quantile_strategies_match_numpy(spark, rows):
    probabilities = {"least": 0, "tenth": 0.1, "half": 0.5, "most": 1}
    expected = []
    for key in {row[0] for row in rows}:
        values = [
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        ]
        stddev = np.std(values, ddof=1) if len(values) > 1 else None
        quantiles = np.quantile(values, list(probabilities.values()))
        expected.append(
            (
                key,
                len(values),
                np.mean(values),
                stddev,
                min(values),
                *quantiles,
                max(values),
            )
        )
    df = make_df(spark, rows, "key string, x bigint, copies int")
    actual = summarise(
        df, ["key"], "x", probabilities, weight="copies", split=F.col("key") != "a"
    )
    assert_rows_equal(actual, expected, 1e-6)


@fast_settings
@given(
    st.lists(integer_values, min_size=10, max_size=60, unique=True), st.integers(1, 60)
)
def test_histogram_counts_every_value_in_its_exact_bin(spark, values, bins):
    low, high = min(values), max(values)
    bin_indices = [
        min((value - low) * bins // (high - low), bins - 1) for value in values
    ]
    counts = histogram(make_df(spark, zip(values), "x bigint"), "x", bins).select(
        "bin", "count"
    )
    assert_rows_equal(
        counts, [(index, bin_indices.count(index)) for index in range(bins)]
    )


@fast_settings
@given(
    st.lists(st.tuples(keys, st.integers(-200, 200), st.integers(1, 70)), min_size=4)
)
def test_missing_dates_finds_gaps_per_key(spark, runs):
    def from_epoch_day(epoch_day):
        return date(1970, 1, 1) + timedelta(epoch_day)

    rows = [(key, start + n) for key, start, length in runs for n in range(length)]
    expected = []
    for key in {key for key, _ in rows}:
        seen = {day for row_key, day in rows if row_key == key}
        expected += [
            (key, from_epoch_day(n))
            for n in range(min(seen), max(seen))
            if n not in seen
        ]
    df = make_df(
        spark, [(key, from_epoch_day(day)) for key, day in rows], "key string, day date"
    )
    assert_rows_equal(missing_dates(df, "key", "day"), expected)


@fast_settings
@given(
    st.lists(st.tuples(keys | st.none(), st.integers(0, 9)), min_size=10, max_size=60)
)
def test_row_numbers_restart_in_each_group(spark, rows):
    expected = [
        (key, value, row_number)
        for key in {key for key, _ in rows}
        for row_number, value in enumerate(
            sorted(v for row_key, v in rows if row_key == key), start=1
        )
    ]
    assert_rows_equal(
        number_rows(make_df(spark, rows, "key string, x int"), ["x"], ["key"]), expected
    )


@fast_settings
@given(
    st.lists(st.lists(st.text('a," ;\\\u00e9', max_size=5), min_size=2), min_size=20)
)
def test_csv_records_round_trip(spark, records):
    lines = [csv_line(record) for record in records]
    assert list(csv.reader(lines)) == records
    fields = F.transform(split_record(F.col("line")), unquote)
    assert tuples(make_df(spark, zip(lines), "line string").select(fields)) == list(
        zip(records)
    )
