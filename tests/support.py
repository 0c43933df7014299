"""Helpers for building test inputs and comparing Spark results with DuckDB and plain Python."""

import io
import math
import os
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.sources.schemas import SCHEMAS
from reelwright.sources.warehouse import Warehouse

# Physical operators that evaluate every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_data_folder(scale: str) -> str:
    """Return the sample data folder for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_source(
    spark: SparkSession, **tables: Iterable[tuple | dict]
) -> dict[str, DataFrame]:
    """Build a mapping of table names to DataFrames for use as a job's source."""
    return {name: make_df(spark, rows, SCHEMAS[name]) for name, rows in tables.items()}


def write_tables(folder: Path, tables: Mapping[str, list]) -> str:
    """Write input tables as Parquet files and return their folder."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse folder with an empty catalog database to simulate a process restart."""
    return Warehouse(warehouse.spark, warehouse.folder, f"reopened_{uuid.uuid4().hex}")


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate the expression for each input, given as a row tuple or a single column value."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [row[0] for row in make_df(spark, rows, schema).select(expression).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rank_top_k(
    pairs: Iterable[tuple], k: int, sign: int = 1, decimals: int = 9
) -> list[tuple]:
    """Return each id's top k neighbors as ``(id, other_id, score, rank)`` tuples.

    Set ``sign`` to -1 to rank the lowest scores first.
    """
    neighbor_scores = defaultdict(dict)
    for source_id, other_id, score in sorted(pairs, key=lambda pair: sign * pair[2]):
        neighbor_scores[source_id][other_id] = score
    return [
        (source_id, other_id, scores[other_id], rank)
        for source_id, scores in neighbor_scores.items()
        for rank, other_id in enumerate(
            sorted(scores, key=lambda key: (-sign * round(scores[key], decimals), key))[
                :k
            ],
            1,
        )
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12)
        return a == b

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_symmetric(pairs: list[tuple]) -> None:
    """Assert that every pair appears in both directions with identical values."""
    assert sorted(pairs) == sorted((b, a, *values) for a, b, *values in pairs)


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, nested loop joins or row-at-a-time Python UDFs."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    unscalable = [name for name in UNSCALABLE_OPERATORS if name in plan]
    assert not unscalable, f"the plan has {unscalable}"


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the result is non-empty and matches the reference SQL's columns and rows."""
    expected = run_sql(sql, folder)
    assert expected.num_rows > 0, "the comparison would prove nothing"
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), collect_rows(expected))
