"""Test helpers for building DataFrames, comparing results and injecting failures."""

import re
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from claimtally.operators.skew import HOT_KEY_ROWS_SETTING
from claimtally.sources.editions import Edition
from tests.datasets import arrow_table

# Force the large-table code paths: disable automatic broadcast joins and lower the hot key threshold.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "20",
}


def frame(spark, schema: StructType | str, table_rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, table_rows))


def run_duckdb(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with every Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance for summation error."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{field.name} differs in {len(differences)} rows: {differences[:5]}"
            )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls last."""
    return sorted(
        rows(df, *columns), key=lambda row: [(value is None, value) for value in row]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "999"}):
        return df._jdf.queryExecution().executedPlan().toString()


def shuffled_scans(df: DataFrame) -> list[str]:
    """Return the file scans whose rows are shuffled before any join filters them."""
    scans, is_shuffled = [], False
    for line in physical_plan(df).splitlines():
        if "FileScan" in line and is_shuffled:
            scans.append(line)
        if re.search("Exchange|Join|Union|Scan|Range", line):
            is_shuffled = "Exchange hashpartitioning" in line or (
                is_shuffled and "Union" in line
            )
    return scans


@contextmanager
def stopping_at(*table_names: str, after: int = 0):
    """Allow ``after`` writes to the given tables, inject a failure before the next, and expect the block to raise."""
    original_write = Edition.write
    write_counter = count()

    def write_or_fail(edition, name, *args):
        if name in table_names and next(write_counter) >= after:
            raise RuntimeError("made-up stop")
        return original_write(edition, name, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(Edition, "write", write_or_fail)
        yield
