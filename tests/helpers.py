"""Test helpers for building inputs and comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from airledger import schemas
from airledger.runtime import create_small_df

MONDAY = datetime(2017, 12, 4)


def minute(n: float) -> datetime:
    return MONDAY + timedelta(minutes=n)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        approx_row = [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        ]
        assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a dataset and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, query)[1]


def make_play_table(
    spark: SparkSession, airings: Iterable[tuple[str, int, datetime]]
) -> DataFrame:
    """A play table in which each ``(station, contentid, playtime)`` was seen once, a minute later."""
    rows = [
        (i, playtime + timedelta(minutes=1), station, contentid, playtime)
        for i, (station, contentid, playtime) in enumerate(airings)
    ]
    return create_small_df(spark, rows, schemas.PLAY)


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component by merging sets one edge at a time."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
