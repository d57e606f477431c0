"""Helpers for comparing results and building small test DataFrames."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidetally.plans.statements import with_definitions
from tidetally.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "BIGINT[]": "array<bigint>",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema. Timestamps are given as epoch microseconds."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str,
) -> list:
    """Apply ``function`` to values of the Spark type ``data_type`` and return the results in input order."""
    df = create_df(spark, list(enumerate(values)), f"place INT, value {data_type}")
    return [
        result for _, result in collect_sorted(df.select("place", function(df.value)))
    ]


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(tables_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return connection


def query_duckdb(tables_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its sorted rows. The query may use the shared SQL definitions."""
    return sort_rows(connect_duckdb(tables_dir).sql(with_definitions(query)).fetchall())


def read_text_lines(directory: Path) -> list[str]:
    """Return the sorted lines of all part files in a directory."""
    texts = (file.read_bytes().decode() for file in directory.glob("part-*"))
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by their non-float values."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_filters(df: DataFrame) -> dict[str, str]:
    """Return the untruncated pushed-down and partition filters of the plan's first file scan."""
    metadata = df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    return {
        name: metadata.apply(name) for name in ("PushedFilters", "PartitionFilters")
    }


def assert_rows_equal(actual: list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, comparing doubles to nine digits. ``actual`` must be sorted."""
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> list[tuple]:
    """Assert that the schema and rows match DuckDB's result for ``sql``, and return the rows."""
    expected = connect_duckdb(tables_dir).sql(sql)
    expected_types = [_SPARK_TYPES[str(data_type)] for data_type in expected.types]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    rows = collect_sorted(df)
    assert_rows_equal(rows, expected.fetchall())
    return rows


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-7)
    return ours == theirs
