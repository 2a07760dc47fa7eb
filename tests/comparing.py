"""Compare results as multisets of rows and load data sets for the reference implementations."""

from collections import Counter
from configparser import ConfigParser
from functools import cached_property, partial
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from templatelens.cli import discover_jobs
from templatelens.plans.sql import load_statement
from tests.models.template import Template

_PINNED_CONFIG = ConfigParser()
_PINNED_CONFIG.read(Path(__file__).with_name("result_columns.ini"))


def _run_job(name, *arguments, **options):
    result = discover_jobs()[name](*arguments, **options)
    assert (
        ", ".join(map(" ".join, result.dtypes)).split()
        == _PINNED_CONFIG["columns"][name].split()
    )
    return result


# Jobs that read the standard input tables. Each call also checks the output column names and types.
JOBS = {name: partial(_run_job, name) for name in _PINNED_CONFIG["columns"]}


def collect_rows(df):
    """Collect a DataFrame's rows as tuples."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(df, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = collect_rows(df), [tuple(row) for row in expected]
    if any(dtype == "double" for _, dtype in df.dtypes):
        approx_expected = [
            tuple(map(_approx_if_float, row))
            for row in sorted(expected, key=_row_sort_key)
        ]
        assert sorted(actual, key=_row_sort_key) == approx_expected
        return
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    if extra or missing:
        pytest.fail(
            f"of {len(expected)} rows, {missing.total()} are missing and {extra.total()} are extra"
            f"\nmissing: {sorted(missing, key=repr)[:2]}\nextra:   {sorted(extra, key=repr)[:2]}"
        )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _row_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


class DataSet:
    """A folder of input tables, exposed as Python objects and as a DuckDB database."""

    def __init__(self, path):
        self.path = str(path)

    def rows(self, name):
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    @cached_property
    def templates(self):
        return [Template(row) for row in self.rows("factory_templates")]

    @cached_property
    def database(self):
        connection = duckdb.connect()
        for table_path in Path(self.path).glob("*.parquet"):
            connection.read_parquet(
                str(table_path / "*" if table_path.is_dir() else table_path)
            ).to_view(table_path.stem)
        return connection

    def stated(self, name):
        """Run the named SQL statement in DuckDB and return the result."""
        return self.database.sql(load_statement(name))
