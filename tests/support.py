"""Helpers for building small source folders and comparing results."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from starload.crosscheck import load_crosscheck_sql
from starload.sources.schemas import SCHEMAS


def _coerce_value(value, arrow_type):
    if not isinstance(value, str | int) or pa.types.is_string(arrow_type):
        return value
    if pa.types.is_decimal(arrow_type):
        return Decimal(value)
    if pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return date.fromisoformat(value) if pa.types.is_date(arrow_type) else value


def write_sources(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every source table as Parquet, leaving those not in `tables` empty.

    Dates, timestamps and decimals may be passed as strings.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name, spark_schema in SCHEMAS.items():
        schema = to_arrow_schema(spark_schema)
        rows = (dict(zip(schema.names, row)) for row in tables.get(name, []))
        records = [
            {f.name: _coerce_value(row.get(f.name), f.type) for f in schema}
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_crosscheck(folder: str, name: str) -> pa.Table:
    return run_sql(folder, load_crosscheck_sql(name))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def _sort_key(row: tuple) -> list:
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is None, value) for value in rounded]


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    rows = (
        tuple(row[name] for name in columns or row) for row in collect_records(result)
    )
    return sorted(rows, key=_sort_key)


def assert_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, allowing rounding error in floats only."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    schemas = [
        [(f.name, str(f.type)) for f in table.schema]
        for table in (actual_table, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} is not {schemas[1]}"
    assert_rows(sorted_rows(actual_table), sorted_rows(expected))
