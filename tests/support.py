"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from marketlens.definitions import build_sql_definition
from marketlens.schemas import SCHEMAS, column_types
from marketlens.sources.folders import Folder

INPUT_TABLES = [name for name in SCHEMAS if name != "unified_orders"]

# Disable automatic broadcast joins so small tables exercise the same shuffles and salted joins as large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
}

_DEFAULT_TIMESTAMP = datetime(2024, 3, 31, 7)
_TIMESTAMP_COLUMNS = (
    "joined_at",
    "created_at",
    "updated_at",
    "requested_at",
    "fetched_at",
    "loaded_at",
    "run_at",
)
_ID_COLUMNS = (
    "row_id",
    "account_id",
    "request_id",
    "page_id",
    "response_id",
    "load_id",
)


def _fill_required_columns(table: str, row_number: int, row: dict) -> dict:
    """Fill non-nullable columns with defaults so tests only specify relevant values. IDs start at 1."""
    unknown_columns = set(row) - set(column_types(table))
    assert not unknown_columns, f"{table} has no column {unknown_columns}"
    defaults = {
        "user_id": 1,
        "page_no": 1,
        **dict.fromkeys(_ID_COLUMNS, row_number),
        **dict.fromkeys(_TIMESTAMP_COLUMNS, _DEFAULT_TIMESTAMP),
    }
    if table.startswith("cafe24"):
        defaults["mall_id"] = "mall"
    if table == "sellers":
        defaults |= {
            "user_id": row_number,
            "username": f"seller{row_number}",
            "email": "",
            "is_active": True,
        }
    if table == "shop_accounts":
        defaults["login_id"] = "login"
    return defaults | row


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in column_types(table).items()
        ]
    )
    rows = [
        _fill_required_columns(table, row_number, row)
        for row_number, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    assert set(tables) <= set(INPUT_TABLES)
    for table in INPUT_TABLES:
        write_table(directory / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)


def sql(source: str | Path, statement: str):
    """Run a SQL statement in DuckDB against the tables in a source directory."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{source}/{table}.parquet'"
        )
    return connection.sql(statement)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql_definition(
    result_df: DataFrame, query_name: str, source: str | Path
) -> None:
    """Assert that the result has the same columns and rows as the query's SQL definition."""
    expected = sql(source, build_sql_definition(query_name))
    assert result_df.columns == list(expected.columns)
    assert_same_rows(result_df.collect(), expected.fetchall())


@contextmanager
def failing_writes(table: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure into writes to the given table, just before or just after the commit."""
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        should_fail = folder.path.endswith(f"/{table}")
        if after_commit or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise OSError("stopped by the test")

    with mock.patch.object(Folder, "create_text", failing_create_text):
        yield


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node in the edge list to the smallest node ID in its connected component."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (components.setdefault(src, {src}), components.setdefault(dst, {dst})),
            key=len,
        )
        larger |= smaller
        components |= dict.fromkeys(smaller, larger)
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on the DataFrame, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that is incremented on every row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_read(_):
        read_counter.add(1)
        return True

    return (
        df.filter(udf(count_read, "boolean").asNondeterministic()(df.columns[0])),
        read_counter,
    )
