"""Test helpers for writing small input tables and comparing results."""

import math
import os
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shelfwise.sources.schemas import INPUT_TABLES
from shelfwise.vocabulary import FEATURES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after 00:00 UTC on Monday, 24 March 2025."""
    return datetime(2025, 3, 24, tzinfo=UTC) + timedelta(hours=hours)


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [field.split() for field in INPUT_TABLES[name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(directory: Path, **tables: Iterable[tuple]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def write_input_files(
    directory: Path, file_name: str, **tables: Iterable[tuple]
) -> str:
    """Add or overwrite one Parquet file in each given table's directory."""
    for name, rows in tables.items():
        (directory / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows), directory / f"{name}.parquet/{file_name}.parquet"
        )
    return str(directory)


def corrupt_files(*files: Path) -> None:
    """Corrupt test files so that reads fail, preserving their size and timestamps."""
    for file in files:
        file_stat = file.stat()
        file.write_bytes(b"?" * file_stat.st_size)
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, in a sort order unaffected by floating-point rounding errors."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)

    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0:.6g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def scaled_products(data_dir: str) -> pd.DataFrame:
    """Return the labelled products sorted by id, with features min-max scaled in pandas."""
    products = pd.read_parquet(f"{data_dir}/labeled_products.parquet")
    values = products[list(FEATURES)].astype(float)
    products[list(FEATURES)] = (values - values.min()) / (
        values.max() - values.min()
    ).replace(0, 1)
    return products.sort_values("pdt_id", ignore_index=True)


def to_matrix(df: pd.DataFrame, columns: Iterable[str] = FEATURES) -> np.ndarray:
    return df[list(columns)].to_numpy(float)


def squared_distances(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    return sum(
        (rows[:, [axis]] - other_rows[:, axis]) ** 2 for axis in range(rows.shape[1])
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_during_write(number: int):
    """Inject a crash into the ``number``-th Parquet write and assert that the job fails.

    That write leaves its data files in place, but no _SUCCESS marker.
    """
    original_write = DataFrameWriter.parquet
    paths = []

    def write_or_crash(writer: DataFrameWriter, path: str) -> None:
        paths.append(path)
        if len(paths) != number:
            return original_write(writer, path)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
            path,
        )
        raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(DataFrameWriter, "parquet", write_or_crash):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
