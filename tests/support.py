"""Helpers shared by the tests."""

import csv
import io
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.schemas import INPUT_TABLES
from epitally.sources.storage import run_concurrently

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables, such as {scale}."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _to_arrow(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    rows = list(rows)
    assert not {name for row in rows for name in row} - set(schema.names)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null. A string `schema` is an input table name."""
    schema = INPUT_TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            _to_arrow(tables.pop(name, []), schema), data_dir / f"{name}.parquet"
        )
    assert not tables
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }


def to_delimited_bytes(header, *records, delimiter="\t", **dialect) -> bytes:
    """Serialize records as delimited text. Dicts follow the header's column order; lists are written as is."""
    buffer = io.StringIO()
    rows = (
        [record.get(name) for name in header] if isinstance(record, dict) else record
        for record in records
    )
    csv.writer(buffer, delimiter=delimiter, **dialect).writerows([header, *rows])
    return buffer.getvalue().encode()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def inject_crash(target, function_name: str, at_call: int = 1):
    """Return a patch that makes `target.function_name` raise `SimulatedCrash` instead of running on call `at_call`."""
    original = getattr(target, function_name)
    call_counter = count(1)

    def crash_or_delegate(*args, **kwargs):
        if next(call_counter) == at_call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return mock.patch.object(target, function_name, crash_or_delegate)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the rows that its tasks read from files, checkpoints and caches."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().nextJobId()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, rounding floats to twelve significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Iterable], expected: DataFrame | Iterable[Iterable]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    rows_match = not extra and not missing
    assert (
        rows_match
    ), f"{len(extra)} unexpected, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the DuckDB result for `sql`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert dict(actual.dtypes) == dict(zip(expected.columns, expected_types))
        assert_same_rows(actual.select(*expected.columns), expected.fetchall())


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, sql: str, *data_dirs: str
) -> None:
    """Run `assert_matches_sql` on `query(spark, data_dir)` for all data directories concurrently."""

    def check(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), sql, data_dir)
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(spark, *(partial(check, data_dir) for data_dir in data_dirs))
