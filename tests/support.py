"""Helpers for building small DataFrames and comparing results."""

import csv
import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftertaste.sources.catalog import SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the input tables and return its (column name, Spark type name) pairs and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [
            (name, _spark_type(str(dtype))) for name, dtype, *_ in result.description
        ], result.fetchall()


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, SCHEMAS[name], rows)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def texts(spark: SparkSession, *values: str | None) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", enumerate(values))


def collect_column(rows: DataFrame, column: Column | str) -> list:
    """Collect the values of one column, ordered by doc_id."""
    return [
        value
        for _, value in sorted(
            collect_rows(rows.select(F.col("doc_id").alias("order"), column))
        )
    ]


def collect_rows(rows: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, comparing floating-point values within `tolerance`."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    differences = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _approx_equal(left, right, tolerance)
    ]
    assert (
        not differences
    ), f"{len(differences)} of {len(expected_rows)} rows differ, such as {differences[:2]!r:.1500}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(rows: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query result and return the row count."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert rows.dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows)
    return len(expected_rows)


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return {"VARCHAR": "string", "INTEGER": "int"}.get(duckdb_type, duckdb_type.lower())


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float | list)])


def _approx_equal(left, right, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _approx_equal(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return False
