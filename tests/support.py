"""Shared test helpers."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.sources.inputs import INPUT_SCHEMAS

HISTORY_SCHEMA = "symbol string, trade_date date, price double"


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def create_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so no Python workers are needed."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_tables_equal(
        df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, non-nested types and rows match, ignoring row order and floating-point noise."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_nested(
            actual_field.type
        ), f"{actual_field} is not {expected_field}"
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (1, str(value) if isinstance(value, list | dict) else value)
