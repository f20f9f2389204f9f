"""Helpers for comparing Spark results with DuckDB and with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from examtally.plain_sql import plain_sql
from examtally.sources.warehouse import Warehouse


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(statement))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns_floats_last)), key=sort_key
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing doubles within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def assert_matches_full_rebuild(warehouse: Warehouse, data_dir: str, year: int) -> None:
    """Assert that a year's tables and reports match a rebuild from raw data and all updates."""
    tables_by_query = {
        "load_candidates": warehouse.candidates,
        "load_schools": warehouse.schools,
        "entity_report": warehouse.report,
        "county_report": warehouse.county_report,
    }
    for query_name, table in tables_by_query.items():
        rebuild_sql = f"""
            WITH merged AS ({plain_sql("merged_records")})
            FROM (WITH candidate_results AS (FROM merged) FROM ({plain_sql(query_name)}))
            WHERE exam_year = {year}
        """
        assert_same_rows(table.read([year]), run_sql(rebuild_sql, data_dir))
