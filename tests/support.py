"""Helpers for comparing Spark results with expected rows and with the SQL specifications."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from fizzlake import Lake

INTERRUPTION_MESSAGE = "interrupted for the test"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, normalizing timestamps to naive UTC datetimes."""
    columns = (
        map(_normalize_value, column.to_pylist()) for column in _as_arrow(table).columns
    )
    return sorted(zip(*columns), key=_sort_key)


def assert_rows_equal(actual: pa.Table | DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match, ignoring order and allowing for floating-point rounding error."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row!r:.600}\nwanted {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table | DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of the SQL query."""
    actual_table = _as_arrow(actual)
    expected_table = run_sql(data_dir, sql)
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected_table)}"
    assert_rows_equal(actual_table, collect_sorted_rows(expected_table))


def list_data_files(directory: str | Path, pattern: str = "*.parquet") -> set[Path]:
    return set(Path(directory).rglob(pattern))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_logged_runs(lake: Lake) -> list[tuple]:
    """Return the layer, status, record count and error of each logged run, oldest first."""
    runs_df = lake.run_log.read().orderBy("last_processed")
    columns = ("layer", "processing_status", "record_count", "error_message")
    return [tuple(run) for run in runs_df.select(*columns).collect()]


@contextmanager
def interrupted_at(owner: object, method: str) -> Iterator[None]:
    """Patch a method to raise, and assert that the ``with`` block fails with that error."""
    with patch.object(
        owner, method, side_effect=InterruptedError(INTERRUPTION_MESSAGE)
    ):
        with pytest.raises(Exception, match=INTERRUPTION_MESSAGE):
            yield


def _as_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted
