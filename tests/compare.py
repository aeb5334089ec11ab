"""Compare a query result with its SQL spec or with explicit expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.specs import spec_sql

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}

# Force large-scale plans on small test data: shuffle joins and groups split into blocks.
CLUSTER_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def spec_rows(data_dir: str, name: str, query: str = "FROM spec") -> list[tuple]:
    """Return the rows of ``query``, with the named SQL spec available as the CTE ``spec``."""
    with connect(data_dir) as connection:
        return connection.sql(f"WITH spec AS ({spec_sql(name)}) {query}").fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_approx_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within float summation error."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_is_approx_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_spec(actual_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the schema and rows match those of the named SQL spec on the same export."""
    with connect(data_dir) as connection:
        expected = connection.sql(spec_sql(name))
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        expected_rows = expected.fetchall()
    assert expected_rows, f"The data gives {name} nothing to find"
    assert_rows(actual_df, expected_rows)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()
