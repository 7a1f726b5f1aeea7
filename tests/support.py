"""Helpers shared by the tests."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.operators.skew import MAX_GROUP_ROWS_SETTING
from tillbook.sources import folders

TABLE_SCHEMAS = {
    **schemas.INPUT_SCHEMAS,
    schemas.REPORTS: schemas.REPORTS_SCHEMA,
    **dict.fromkeys(schemas.RECORD_SCHEMAS, schemas.LINES_SCHEMA),
}

# Force small inputs through the large-data code paths: disable broadcast joins and partition
# coalescing, and treat a group of a few hundred rows as too large for one task.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "1k",
    MAX_GROUP_ROWS_SETTING: "50",
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_move(allowed: int) -> Iterator[None]:
    """Simulate a publishing crash by raising ``InterruptedError`` after ``allowed`` moves."""
    original_move = folders.move
    call_counter = count()

    def move_or_raise(*args: object) -> None:
        if next(call_counter) >= allowed:
            raise InterruptedError
        original_move(*args)

    with mock.patch.object(folders, "move", move_or_raise):
        yield


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from row tuples."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def write_tables(data_dir: Path, **rows: Sequence[Sequence]) -> str:
    """Write each table's rows to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(rows.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=500)
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def tuples(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as plain tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_rows(rows: Iterable[Sequence], float_indices: set[int]) -> list[Sequence]:
    """Sort by non-float columns first so that floating-point rounding cannot reorder rows."""

    def sort_key(row: Sequence) -> list:
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        values = (row[i] for i in column_order)
        return [(2,) if v is None else (1,) if v != v else (0, v) for v in values]

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if left is None or right is None or not isinstance(left, float):
        return left == right
    both_nan = math.isnan(left) and math.isnan(right)
    return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)


def assert_rows_equal(
    actual: DataFrame | Sequence[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = tuples(actual) if isinstance(actual, DataFrame) else actual
    expected_rows = list(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    float_indices = {
        i
        for row in actual_rows
        for i, value in enumerate(row)
        if isinstance(value, float)
    }
    for left, right in zip(
        _sort_rows(actual_rows, float_indices), _sort_rows(expected_rows, float_indices)
    ):
        pairs = zip(left, right, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{left} instead of {right}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert actual.columns == expected_columns
    assert_rows_equal(actual, expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count input rows (``read``) and shuffled rows (``shuffled``) for Spark jobs in the block.

    ``memory`` sums their peak execution memory (sorts, joins and aggregations) in bytes.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "counted")
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    for stage_id in {stage for job in jobs for stage in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
            metrics.update(memory=stage.peakExecutionMemory())
