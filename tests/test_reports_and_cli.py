"""Test report job output tables and the CLI."""

import numpy as np
import pandas as pd
import pytest

from tests import tiny
from tests.support import assert_rows_equal, tuples, write_tables
from tillbook import cli
from tillbook.plans.audits import jobs
from tillbook.plans.catalog import all_jobs
from tillbook.plans.exports.jobs import clean_inputs
from tillbook.schemas import FLAGS, HISTORY_SCHEMA, STORES_SCHEMA
from tillbook.sources.paths import list_entries

PROFILE_ROW_COUNTS = {"summary": 1, "first_rows": 5}

# Expected row count of each job's output tables for the tiny dataset.
EXPECTED_ROW_COUNTS = {
    jobs.audit_inputs: {"summary": 22, "columns": 19},
    jobs.inspect_history: {
        **PROFILE_ROW_COUNTS,
        "columns": 8,
        "numeric_summary": 5,
        "text_summary": 2,
        "continuity": 3,
        "gap_distribution": 3,
        "open_status_ranges": 2,
        "frequencies": 9,
    },
    jobs.inspect_future: {
        **PROFILE_ROW_COUNTS,
        "columns": 7,
        "missing_open": 2,
        "frequencies": 8,
    },
    jobs.inspect_metadata: {
        "summary": 1,
        "first_rows": 3,
        "columns": 4,
        "numeric_summary": 1,
        "frequencies": 4,
    },
    jobs.explore_history: {
        "summary": 23,
        "histogram": 50,
        "box_stats": 1,
        "correlation_matrix": 25,
        "daily_trend": 8,
        "scatter_sample": 15,
    },
    clean_inputs: {"future_days": 5, "store_meta": 3},
}


@pytest.fixture
def tiny_dir(tmp_path):
    return write_tables(tmp_path / "in", **tiny.TABLES)


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS, ids=lambda job: job.__name__)
def test_report_writes_expected_tables(spark, tiny_dir, tmp_path, job):
    out = str(tmp_path / "out")
    job(spark, tiny_dir, out)
    row_counts = {
        name: spark.read.parquet(f"{out}/{name}").count()
        for name in list_entries(spark, out)
    }
    assert row_counts == EXPECTED_ROW_COUNTS[job]


def _written(spark, job, data_dir, output_dir):
    job(spark, data_dir, str(output_dir))
    return lambda name: spark.read.parquet(str(output_dir / name))


def _rows(table: pd.DataFrame | pd.Series) -> list[tuple]:
    pdf = table.reset_index().astype(object)
    return list(pdf.where(pdf.notna(), None).itertuples(index=False))


def test_history_report_tables_match_pandas(spark, tiny_dir, tmp_path):
    read_table = _written(spark, jobs.inspect_history, tiny_dir, tmp_path / "out")
    history_pdf = pd.DataFrame(tiny.HISTORY, columns=HISTORY_SCHEMA.names)
    assert_rows_equal(
        read_table("columns").select("column_name", "n_missing"),
        _rows(history_pdf.isna().sum()),
    )
    assert_rows_equal(
        read_table("columns").select("column_name", "n_present"),
        _rows(history_pdf.count()),
    )
    assert_rows_equal(read_table("numeric_summary"), _rows(history_pdf.describe().T))
    assert_rows_equal(
        read_table("text_summary"),
        _rows(history_pdf[["store_id", "state_holiday"]].describe().T),
    )
    ranges = history_pdf.groupby("open")[["sales", "customers"]].agg(
        ["min", "max", "mean"]
    )
    assert_rows_equal(read_table("open_status_ranges"), _rows(ranges))
    frequencies = [
        (
            (flag, None, n, None)
            if value is None
            else (flag, str(value), n, n / history_pdf[flag].count())
        )
        for flag in FLAGS
        for value, n in history_pdf[flag].value_counts(dropna=False).items()
    ]
    assert_rows_equal(read_table("frequencies"), frequencies)
    gaps = [("store_1", 0), ("store_2", 2), ("store_10", 1)]
    assert_rows_equal(read_table("continuity").select("store_id", "missing_days"), gaps)
    assert_rows_equal(read_table("gap_distribution"), [(0, 1), (1, 1), (2, 1)])


def test_chart_tables_match_pandas(spark, tiny_dir, tmp_path):
    read_table = _written(spark, jobs.explore_history, tiny_dir, tmp_path / "out")
    history_pdf = pd.DataFrame(tiny.HISTORY, columns=HISTORY_SCHEMA.names)
    counts, edges = np.histogram(history_pdf.sales.dropna(), 50)
    assert_rows_equal(read_table("histogram"), zip(range(50), edges, edges[1:], counts))
    assert_rows_equal(read_table("box_stats"), [(41.25, 60.0, 97.5, 0.0, 120.0, 1)])
    totals = history_pdf.groupby("date")[["sales"]].sum()
    assert_rows_equal(
        read_table("daily_trend"),
        _rows(totals.assign(mean=totals.sales.rolling(7).mean())),
    )
    merged = history_pdf.merge(
        pd.DataFrame(tiny.STORES, columns=STORES_SCHEMA.names), how="left"
    )
    matrix = merged.drop(columns="open").corr(numeric_only=True)
    assert_rows_equal(
        read_table("correlation_matrix").dropna(), _rows(matrix.stack().dropna())
    )
    assert_rows_equal(read_table("scatter_sample"), tiny.HISTORY)


def test_cli_forwards_options_then_saves_and_prints_result(
    spark, tiny_dir, tmp_path, capsys
):
    options = ["--store", "store_2", "--n", "1", "--save", str(tmp_path)]
    cli.main(["recent_store_history", tiny_dir, *options])
    saved = spark.read.parquet(str(tmp_path / "recent_store_history"))
    assert tuples(saved) == [(1, tiny.jan(5), 0, 30, 0)]
    assert "2024-01-05" in capsys.readouterr().out


def test_export_job_requires_output_dir(spark, tiny_dir, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["clean_inputs", tiny_dir])
    cli.main(
        [
            "clean_inputs",
            tiny_dir,
            "--output-dir",
            str(tmp_path),
            "--fill-store",
            "store_1",
        ]
    )
    cleaned = spark.read.parquet(str(tmp_path / "future_days"))
    assert_rows_equal(cleaned.where("open IS NULL").select("store_id"), [("store_2",)])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())
