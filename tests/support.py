"""Test helpers for comparing results and querying a directory of Parquet tables with DuckDB."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from reelgraph.sources.tables import SCHEMAS


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def rows(table) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list, sorted by all but the float and list columns."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_row_sort_key)


def assert_tables_equal(actual, expected) -> None:
    """Assert that two tables are equal as multisets, with a tolerance for floating-point summation order."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_within_sampling_error(observed: Counter, expected: dict) -> None:
    """Assert that only expected outcomes were sampled, with each count within five standard deviations."""
    assert set(observed) <= set(expected)
    for outcome, mean in expected.items():
        assert abs(observed[outcome] - mean) <= 5 * math.sqrt(mean) + 2, outcome


def read_part_file_lines(directory) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    return [
        line
        for part in sorted(Path(directory).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def remove_last_commit(stream_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the last micro-batch was committed."""
    commits_dir = Path(stream_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def get_file_mtimes(directory) -> dict[str, int]:
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def session_setting(spark, key: str, value: str):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def _row_sort_key(row: tuple) -> list:
    return [
        (0, 0) if value is None or isinstance(value, float | list) else (1, value)
        for value in row
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-13)
    return found == wanted
