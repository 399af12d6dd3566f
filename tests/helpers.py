"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.scale.skew import MIN_HOT_ROWS_SETTING
from tallyhouse.schemas import TABLES

START = datetime(2025, 3, 1, tzinfo=UTC)

# Force small tables through the code paths used for large, skewed tables.
FORCE_SPLIT_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`, which is on a minute boundary."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(spark, rows: Iterable[Mapping], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema.toNullable())


def write_file(path: Path, rows: Iterable[Mapping], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_data_dir(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        write_file(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return records(pq.read_table(f"{data_dir}/{name}.parquet"))


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = TABLES) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in tables:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    """Convert a result to a list of dictionaries with timestamps in UTC."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return [{name: _to_utc(value) for name, value in row.items()} for row in rows]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values()) for row in records(df.select(*columns).orderBy(*columns))
    ]


def get_scanned_buckets(df: DataFrame) -> set[str]:
    """Return the bucket partitions that contain the DataFrame's input files."""
    return {
        segment
        for path in df.inputFiles()
        for segment in path.split("/")
        if segment.startswith("bucket=")
    }


def assert_same_rows(actual, expected) -> None:
    """Assert that two results are equal as multisets of rows, tolerating float error from summation order."""
    actual, expected = (
        sorted(records(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (value, expected_row[name])
            for name, value in actual_row.items()
            if not _values_match(value, expected_row[name])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values: Mapping[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _values_match(a, b) -> bool:
    return a == b or (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-10)
    )


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    return repr([value for value in values if not isinstance(value, float)]), [
        v for v in values if isinstance(v, float)
    ]
