"""Test jobs against hand-calculated results to catch errors shared with their reference SQL."""

from datetime import date, timedelta

import pytest

from tests import awkward, tiny
from tests.support import assert_rows_equal, write_tables
from tests.tiny import jan
from tillbook.plans.catalog import all_jobs


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        return all_jobs()[name](spark, write_tables(tmp_path, **tables))

    return run_job


def make_history_row(day, sales, store="s", opened=1, promo=0, holiday="0"):
    return store, day, sales, 1, opened, promo, holiday, 0


def planned(day, store="s", opened=1, promo=0):
    return store, day, None, opened, promo, "0", 0


def test_closure_spells(run):
    closed_rows = [
        make_history_row(jan(n), 0, opened=0)
        for n in [*range(3, 10), *range(11, 18), *range(19, 25)]
    ]
    # An open row on Jan 14 breaks the second closure; Jan 24 is outside the post-closure window.
    open_rows = [
        make_history_row(jan(1), 10),
        make_history_row(jan(2), 20),
        make_history_row(jan(2), 60),
        make_history_row(jan(10), 7),
        make_history_row(jan(14), 9),
    ]
    actual = run(
        "closure_spells",
        store_days=[*closed_rows, *open_rows, make_history_row(jan(24), 999)],
    )
    assert_rows_equal(actual, [("s", jan(3), jan(9), 7, 30.0, 8.0)])


def test_dense_store_calendar(run):
    rows = [
        make_history_row(jan(1), 10),
        make_history_row(jan(1), 20),
        make_history_row(jan(2), None),
        make_history_row(jan(9), 5),
        make_history_row(None, 1),
    ]
    assert_rows_equal(
        run("dense_store_calendar", store_days=rows),
        [
            ("s", jan(1), 2, 15.0, "observed"),
            ("s", jan(2), 1, None, "unknown"),
            *(("s", jan(n), 0, None, "unknown") for n in range(3, 8)),
            ("s", jan(8), 0, 15.0, "filled"),
            ("s", jan(9), 1, 5.0, "observed"),
        ],
    )


def test_peak_days(run):
    rows = [
        make_history_row(jan(1), 10),
        make_history_row(jan(8), 20),
        make_history_row(jan(15), None),
        make_history_row(jan(22), 50),
    ]
    rows += [
        make_history_row(jan(29), 60, promo=1),
        make_history_row(jan(29), 40, "t", holiday="A"),
        make_history_row(jan(30), 999),
    ]
    rows += [make_history_row(date(2024, 2, 5), 30, holiday="b")]
    assert_rows_equal(
        run("peak_days", store_days=rows),
        [
            (1, jan(29), 100, 20.0, 0.5, 0.0, 0.0),
            (2, date(2024, 2, 5), 30, 42.5, 0.0, 1.0, 0.0),
        ],
    )


def test_covariate_shift(run):
    assert_rows_equal(
        run("covariate_shift", **tiny.TABLES),
        [
            ("store_1", "open", 8, 1, 1 / 4),
            ("store_1", "promo", 8, 2, 1 / 8),
            ("store_1", "state_holiday", 8, 2, 1 / 8),
            ("store_1", "school_holiday", 8, 2, 1 / 4),
            ("store_2", "open", 4, 1, 3 / 4),
            ("store_2", "promo", 4, 2, 0.0),
            ("store_2", "state_holiday", 3, 2, 1 / 3),
            ("store_2", "school_holiday", 4, 2, 3 / 4),
        ],
    )


def test_monthly_type_trend(run):
    rows = [
        make_history_row(date(2023, 1, 5), 100),
        make_history_row(jan(5), 150),
        make_history_row(jan(6), 40, "new"),
        make_history_row(jan(6), 9, "x"),
    ]
    stores = [("s", "a", "a", 1.0), ("new", "a", "a", 1.0), ("new", "a", "c", 2.0)]
    assert_rows_equal(
        run("monthly_type_trend", store_days=rows, store_meta=stores),
        [("a", date(2023, 1, 1), 100, 1, 0, None), ("a", jan(1), 230, 2, 1, 1.5)],
    )


def test_segment_sales_totals(run):
    assert_rows_equal(
        run("segment_sales_totals", **tiny.TABLES).filter("totalled IN (3, 6, 7)"),
        [
            (3, "a", None, None, 6, 1, 1500, 250.0),
            (3, "b", None, None, 3, 1, 170, 170 / 3),
            (3, None, None, None, 2, 1, 85, 42.5),
            (6, None, None, 0, 4, 2, 330, 82.5),
            (6, None, None, 1, 7, 3, 1425, 1425 / 7),
            (7, None, None, None, 11, 3, 1755, 1755 / 11),
        ],
    )


def test_store_promo_lift(run):
    rows = [
        make_history_row(jan(1), 100),
        make_history_row(jan(2), 200),
        make_history_row(jan(8), 130, promo=1),
        make_history_row(jan(3), 470, promo=1),
    ]
    rows += [
        make_history_row(jan(15), 999, opened=0),
        make_history_row(jan(1), 5, "t", promo=1),
    ]
    assert_rows_equal(
        run("store_promo_lift", store_days=rows),
        [("s", 2, 2, 300.0, 150.0, 2.0, 1.3), ("t", 1, 0, 5.0, None, None, None)],
    )


def test_forecast_intervals(run):
    sales_by_week_lag = {1: 10, 2: 20, 52: 40, 53: 999}
    rows = [
        make_history_row(jan(29) - timedelta(weeks=n), sales)
        for n, sales in sales_by_week_lag.items()
    ]
    horizon_rows = [
        planned(jan(29)),
        planned(jan(29), opened=0),
        planned(jan(29), promo=1),
    ]
    assert_rows_equal(
        run("forecast_intervals", store_days=rows, future_days=horizon_rows).drop(
            "store_id", "date"
        ),
        [(3, 12.0, 20.0, 36.0), (3, 0.0, 0.0, 0.0), (0, None, None, None)],
    )


def test_forecast_new_stores(run):
    horizon_rows = [planned(jan(9), "new", promo=promo) for promo in (0, 1)]
    horizon_rows += [
        planned(jan(10), "new", opened=0),
        planned(jan(14), "new"),
        planned(jan(9), "store_1"),
    ]
    stores = [*tiny.STORES, ("new", "b", "c", None), ("new", "c", "a", None)]
    actual = run(
        "forecast_new_stores",
        store_days=tiny.HISTORY,
        future_days=horizon_rows,
        store_meta=stores,
    )
    assert_rows_equal(
        actual,
        [
            ("new", jan(9), 220 / 3, "chain"),
            ("new", jan(9), 60.0, "segment"),
            ("new", jan(10), 0.0, "closed"),
            ("new", jan(14), None, "chain"),
        ],
    )


def test_infer_file_schemas(run):
    lines = ['n,"x",gap,day', "1,1.5,1,2024-01-01", '-2,"3",NA,', "too,few", ""]
    actual = run(
        "infer_file_schemas", meta_lines=awkward.make_line_rows({"f.csv": lines})
    )
    assert_rows_equal(
        actual.drop("dataset", "file_name"),
        [
            (1, "n", "bigint", 2, 0),
            (2, "x", "double", 2, 0),
            (3, "gap", "double", 2, 1),
            (4, "day", "string", 2, 1),
        ],
    )


def test_store_id_variants(run):
    variants = ["store_1\t", " store_1 ", "STORE_1", "störe_1", "store_1 (moved)"]
    rows = [
        make_history_row(jan(1), 1, store)
        for store in [*variants, "store_1", "store_11", "store _1"]
    ]
    actual = run("store_id_variants", store_days=rows, store_meta=tiny.STORES)
    assert_rows_equal(
        actual, [("store_days", variant, 1, "store_1", 1) for variant in variants]
    )


def test_stuck_sales_runs(run):
    rows = [make_history_row(jan(n), 50) for n in (1, 2, 3, 5, 6, 8, 9)] + [
        make_history_row(jan(7), 0, opened=0)
    ]
    rows += [make_history_row(jan(n), 51) for n in range(10, 16)]
    assert_rows_equal(
        run("stuck_sales_runs", store_days=rows), [("s", jan(1), jan(9), 7, 50.0)]
    )


def test_isolated_store_days(run):
    days = [
        date(2023, 12, 4),
        jan(1),
        jan(2),
        jan(29),
        date(2024, 6, 1),
        date(2024, 6, 2),
    ]
    rows = [
        *(make_history_row(day, 1) for day in days),
        make_history_row(jan(1), 1, "single"),
    ]
    assert_rows_equal(
        run("isolated_store_days", store_days=rows), [("s", date(2023, 12, 4), 28)]
    )


def test_store_and_day_effects_plan_size_is_bounded_for_wide_date_range(run):
    rows = [
        make_history_row(jan(1), 10),
        make_history_row(date.max, 30),
        make_history_row(jan(1), 20, "t"),
        make_history_row(date.max, 60, "t"),
    ]
    actual = run("store_and_day_effects", store_days=rows)
    store_effects = [("store", "s", 2, 20.0), ("store", "t", 2, 40.0)]
    assert_rows_equal(
        actual,
        [
            *store_effects,
            ("date", "2024-01-01", 2, 0.5),
            ("date", "9999-12-31", 2, 1.5),
        ],
    )
    assert len(actual._jdf.queryExecution().analyzed().toString()) < 20_000
