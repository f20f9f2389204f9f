"""Helpers for building small test tables from dictionaries. Omitted columns default to null."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from examtally import schemas

RAW_SCHEMAS = {
    "candidate_results": schemas.CANDIDATE_RESULTS,
    "school_registry": schemas.SCHOOL_REGISTRY,
    "code_remaps": schemas.CODE_REMAPS,
    "extra_schools": schemas.EXTRA_SCHOOLS,
    "counties": schemas.COUNTIES,
    "result_updates": schemas.RESULT_UPDATES,
    "candidate_files": schemas.CANDIDATE_FILES,
    "registry_files": schemas.REGISTRY_FILES,
    "chart_selections": schemas.CHART_SELECTIONS,
}

YEAR = 2024


def build_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries. Decimal columns accept plain numbers.

    ``exam_year`` defaults to 2024, and a bigint first column defaults to the 1-based row number.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = []
    for row_number, row in enumerate(rows, 1):
        defaults = (
            {arrow_schema[0].name: row_number}
            if arrow_schema[0].type == pa.int64()
            else {}
        )
        values = row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        record = {**defaults, "exam_year": YEAR, **values}
        for field in arrow_schema:
            if pa.types.is_decimal(field.type) and record.get(field.name) is not None:
                record[field.name] = Decimal(str(record[field.name]))
        records.append(record)
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from rows in the format accepted by :func:`build_arrow_table`."""
    return spark.createDataFrame(build_arrow_table(schema, rows))


def write_raw_tables(output_dir: Path, **rows_by_table) -> str:
    """Write all raw tables to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in RAW_SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect some or all columns as sorted tuples, with decimals as floats for easy comparison."""

    def decimal_to_float(value):
        return float(value) if isinstance(value, Decimal) else value

    rows = [
        tuple(map(decimal_to_float, row))
        for row in df.select(*(columns or ["*"])).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_files(directory: Path | str) -> set[str]:
    """Return the relative paths of all files under a directory. Spark never reuses file names."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_manifest(export_dir: Path, year: int) -> dict:
    """Read a published year's manifest directly, as an external consumer would."""
    return json.loads((export_dir / str(year) / "manifest.json").read_text())


def list_released_files(export_dir: Path, year: int) -> list[Path]:
    """Return the paths of the files listed in a published year's manifest."""
    manifest = read_manifest(export_dir, year)
    return [
        export_dir / manifest["folder"] / file["name"] for file in manifest["files"]
    ]
