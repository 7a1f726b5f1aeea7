"""Tests for CSV ingestion and exports. Corrupted lines are synthetic test data."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests import awkward, tiny
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    tuples,
    write_tables,
)
from tests.tiny import jan
from tillbook.plans.audits.jobs import audit_inputs
from tillbook.plans.catalog import get_reference_sql
from tillbook.plans.exports import jobs
from tillbook.preparation import deliveries, validation
from tillbook.schemas import (
    HISTORY_LINES,
    HISTORY_SCHEMA,
    HORIZON_SCHEMA,
    STORES_SCHEMA,
)
from tillbook.sources.csv_files import csv_scan, csv_sink
from tillbook.sources.lines import read_delivery


def _read_exported_rows(export_dir: Path, header: list[str]) -> list[tuple]:
    """Read exported rows in file name order, using a CSV parser independent of Spark."""
    rows = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            file_header, *records = csv.reader(file)
        assert file_header == header
        rows += map(tuple, records)
    return rows


def _assert_export_matches(export_dir: Path, df) -> None:
    double_indices = {i for i, (_, dtype) in enumerate(df.dtypes) if dtype == "double"}

    def normalize(row):
        fields = ("" if value is None else str(value) for value in row)
        return tuple(
            str(float(f)) if f and i in double_indices else f
            for i, f in enumerate(fields)
        )

    assert sorted(
        map(normalize, _read_exported_rows(export_dir, df.columns))
    ) == sorted(map(normalize, tuples(df)))


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        " padded ",
        'a "quote", a comma',
        "back\\slash\\",
        "#hash",
        "two\nlines",
        None,
    ]
    rows = [(text, 12_345_678.5, jan(2)) for text in texts]
    df = make_df(spark, rows, "t string, x double, d date")
    csv_sink(df, str(tmp_path / "out"))
    _assert_export_matches(tmp_path / "out", df)
    assert_rows_equal(
        csv_scan(spark, str(tmp_path / "out"), df.schema, multi_line=True), tuples(df)
    )


def test_csv_scan_matches_schema_columns_by_name(spark, tmp_path):
    (tmp_path / "plan.csv").write_text(
        "date,store_id,open,customers,promo,school_holiday,state_holiday,note\n"
        "2024-01-09,store_1,1.0,,0,NA,0,007\n"
    )
    horizon_df = csv_scan(spark, str(tmp_path), HORIZON_SCHEMA)
    assert tuples(horizon_df) == [(jan(9), "store_1", 1, None, 0, None, "0", "007")]


def test_csv_scan_infers_schema_from_all_rows(spark, tmp_path):
    (tmp_path / "any.csv").write_text("a,b,c,d\n" + "1,1,0,\n" * 500 + "2,NA,x,\n")
    types = [dtype for _, dtype in csv_scan(spark, str(tmp_path)).dtypes]
    assert types == ["bigint", "double", "string", "double"]


def test_csv_scan_raises_on_malformed_value_or_missing_column(spark, tmp_path):
    (tmp_path / "plan.csv").write_text(
        f"{awkward.HORIZON_HEADER}\ns,2024-01-09,,0.5,0,0,0\n"
    )
    with pytest.raises(
        SparkRuntimeException, match="Malformed int in column open: 0.5"
    ):
        csv_scan(spark, str(tmp_path), HORIZON_SCHEMA).collect()
    with pytest.raises(ValueError, match="lacks the columns"):
        csv_scan(spark, str(tmp_path), make_df(spark, [], "absent int").schema)


@pytest.mark.usefixtures("large_data_routes")
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    input_dir = awkward.write_input_files(
        tmp_path / "in box", awkward.make_history_files() | awkward.make_store_files()
    )
    lines_df = read_delivery(spark, input_dir, HISTORY_LINES)
    header = awkward.HISTORY_HEADER.split(",")
    expected = [
        (*row[1:], header)
        for row in awkward.make_line_rows(awkward.make_history_files())
    ]
    assert_rows_equal(lines_df.drop("line_id"), expected)
    assert lines_df.select("line_id").distinct().count() == lines_df.count()


def test_read_delivery_raises_on_missing_input_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_delivery(spark, str(tmp_path), HISTORY_LINES)


@pytest.mark.parametrize("job", [audit_inputs, jobs.prepare_future])
def test_csv_and_table_inputs_give_same_results(spark, tmp_path, job):
    files = {
        "sales_2024.csv": [
            awkward.HISTORY_HEADER,
            *map(awkward.csv_line, tiny.HISTORY),
        ],
        "plans [new]/future.csv": [
            awkward.HORIZON_HEADER,
            *map(awkward.csv_line, tiny.HORIZON),
        ],
        "meta.csv": [awkward.STORES_HEADER, *map(awkward.csv_line, tiny.STORES)],
    }
    result = job(spark, awkward.write_input_files(tmp_path / "csv", files))
    assert_matches_sql(
        result, write_tables(tmp_path / "same", **tiny.TABLES), get_reference_sql(job)
    )


def test_strict_mode_fails_before_writing_output(spark, awkward_dir, tmp_path):
    with pytest.raises(
        deliveries.MalformedDateError, match=r"broken.csv, line \d+: s,2023"
    ):
        jobs.export_from_files(spark, awkward_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_interrupted_export_preserves_previous_output_until_rerun(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    old_df = jobs.export_from_files(spark, awkward_dir, str(tmp_path))

    def fail_on_second_export(df, path):
        if path.endswith("future-meta"):
            raise InterruptedError
        csv_sink(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "csv_sink", fail_on_second_export)
        jobs.export_from_files(spark, empty_dir, str(tmp_path))
    _assert_export_matches(
        tmp_path / "sales-meta", old_df.filter("dataset = 'history'").drop("dataset")
    )

    new_df = jobs.export_from_files(spark, empty_dir, str(tmp_path))
    _assert_export_matches(tmp_path / "sales-meta", new_df.drop("dataset"))


def test_exports_in_shared_directory_overwrite_only_their_own_output(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    jobs.prepare_history(spark, awkward_dir, str(tmp_path))
    future_df = jobs.prepare_future(spark, awkward_dir, str(tmp_path))
    history_df = jobs.prepare_history(spark, awkward_dir, str(tmp_path))
    _assert_export_matches(tmp_path / "sales-meta", history_df)
    _assert_export_matches(tmp_path / "future-meta", future_df)
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.usefixtures("large_data_routes")
def test_sorted_export_is_globally_ordered_across_files(spark, awkward_dir, tmp_path):
    for _ in range(2):
        result = jobs.sorted_history_export(spark, awkward_dir, str(tmp_path))
    export_dir = tmp_path / jobs.SORTED_EXPORT
    _assert_export_matches(export_dir, result)
    ordinals = [int(row[0]) for row in _read_exported_rows(export_dir, result.columns)]
    assert ordinals == list(range(1, len(ordinals) + 1))
    assert len(list(export_dir.glob("*.csv"))) > 1


def _make_csv_lines(header: str, rows, step: int = 1) -> list[str]:
    """Build CSV header and data lines, reversing the column order if ``step`` is -1."""
    return [awkward.csv_line(row[::step]) for row in [header.split(","), *rows]]


@pytest.fixture
def mixed_orders(tmp_path) -> str:
    files = {
        "history_1.csv": _make_csv_lines(awkward.HISTORY_HEADER, tiny.HISTORY[:7], -1),
        "history_2.csv": _make_csv_lines(awkward.HISTORY_HEADER, tiny.HISTORY[7:]),
        "future.csv": _make_csv_lines(awkward.HORIZON_HEADER, tiny.HORIZON, -1),
        "meta.csv": _make_csv_lines(awkward.STORES_HEADER, tiny.STORES, -1),
    }
    return awkward.write_input_files(tmp_path / "mixed", files)


def test_lenient_loader_recovers_rows_that_fail_strict_validation(
    spark, mixed_orders, tmp_path
):
    files = {
        "meta_odd.csv": [
            f"note,{awkward.STORES_HEADER},store_id",
            "x,s,#N/A,a,nan,t",
            "x,u",
            ",,,,,,",
        ],
        "meta_bad.csv": ["store,type,assortment,competition_distance", "v,a,a,1"],
    }
    awkward.write_input_files(Path(mixed_orders), files)
    rejected = [("meta_odd.csv", 4, "shape"), ("meta_bad.csv", 2, "header")]
    errors_df = jobs.validate_input_files(spark, mixed_orders).select(
        "file_name", "line_no", "reason"
    )
    assert_rows_equal(
        errors_df,
        [("meta_odd.csv", 2, "number"), ("meta_odd.csv", 3, "shape"), *rejected],
    )

    loaded_df = jobs.load_files_by_header(spark, mixed_orders, str(tmp_path / "out"))
    stores_df = loaded_df.filter("dataset = 'meta_lines'").select(STORES_SCHEMA.names)
    assert_rows_equal(
        stores_df, [*tiny.STORES, ("s", None, "a", None), ("u", None, None, None)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/quarantine")).select(errors_df.columns),
        rejected,
    )


def test_csv_scan_recognizes_common_null_markers(spark, tmp_path):
    rows = [
        ("s", "a", marker, marker)
        for marker in ("nan", "n/a", "None", "<NA>", "#N/A", "-1.#IND")
    ]
    input_dir = awkward.write_input_files(
        tmp_path, {"meta.csv": _make_csv_lines(awkward.STORES_HEADER, rows)}
    )
    assert tuples(csv_scan(spark, input_dir, STORES_SCHEMA)) == [
        ("s", "a", None, None)
    ] * len(rows)


def test_ingestion_assigns_unique_ids_when_file_name_is_reused(spark, tmp_path):
    batches = [
        ("a", tiny.HISTORY[:2]),
        ("b", tiny.HISTORY[2:4]),
        ("a", tiny.HISTORY[0:5:4]),
    ]
    for batch_id, (name, rows) in enumerate(batches):
        files = {f"history_{name}.csv": _make_csv_lines(awkward.HISTORY_HEADER, rows)}
        input_dir = awkward.write_input_files(tmp_path / str(batch_id), files)
        ingested_df = jobs.ingest_history_files(spark, input_dir, str(tmp_path / "out"))
    assert_rows_equal(ingested_df.drop("line_id"), tiny.HISTORY[:5])
    assert len(set(tuples(ingested_df.select("line_id")))) == 5


def test_only_valid_rows_are_published_and_pass_revalidation(
    spark, history, stores, tmp_path
):
    validated_df = validation.publish_validated(history, stores, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows_equal(
        quarantined_df.select("store_id", "date", "verdict"),
        [
            ("store_2", jan(2), "copy"),
            ("store_2", jan(5), "closed_with_sales"),
            ("store_10", jan(1), "unlisted_store"),
            *[("store_10", jan(3), "conflict")] * 2,
        ],
    )
    published_df = validated_df.filter("verdict = 'published'")
    _assert_export_matches(
        tmp_path / validation.VALIDATED_EXPORT, published_df.drop("verdict")
    )
    assert_rows_equal(
        validation.validate_history(published_df.select(HISTORY_SCHEMA.names), stores),
        tuples(published_df),
    )


def test_row_count_mismatch_aborts_publish(
    spark, history, stores, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        validation, "csv_sink", lambda df, path: csv_sink(df.limit(3), path)
    )
    with pytest.raises(validation.RowCountMismatchError):
        validation.publish_validated(history, stores, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["_staging"]
