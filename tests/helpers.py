"""Test helpers for building input data, comparing results and inspecting Spark plans."""

import os
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from quayside.sources.landing import Landing
from tests import awkward

# These settings make Spark plan small test tables the way it would plan large ones.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def to_multiset(rows) -> Counter:
    """Return rows as a multiset, rounding doubles so that summation order does not matter."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus rows: {str(sorted(extra, key=str)[:5]):.900}\n"
            f"{len(missing)} lacking rows: {str(sorted(missing, key=str)[:5]):.900}"
        )


def run_sql(statement: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with each table as a view, and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(tables_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


@contextmanager
def settings(spark, values: dict):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(tasks: dict) -> dict[str, Future]:
    """Run callables in a thread pool, since small Spark jobs leave most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(function) for name, function in tasks.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def record_written_plans(monkeypatch) -> list[str]:
    """Return a list that captures the final adaptive plan of each subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        writer._df.collect()
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def make_landing(spark, folder: Path, files) -> Landing:
    """Build a table-backed landing area from ``(key, text or bytes or None)`` pairs."""
    for name, rows in awkward.build_landing_rows(files).items():
        awkward.write_table(folder, name, rows)
    return Landing.from_tables(spark, str(folder))


def write_files(folder: Path, files: dict, modified: float | None = None) -> str:
    """Write files under ``folder`` from a mapping of relative paths to text or bytes."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        if modified is not None:
            os.utime(path, (modified, modified))
    return str(folder)


def read_stored_rows(folder: Path, *columns: str) -> list[tuple]:
    """Read the given columns (all by default) from a folder's Parquet files without Spark."""
    tables = (pq.ParquetFile(path).read() for path in folder.glob("*.parquet"))
    rows = (row for table in tables for row in table.to_pylist())
    return [tuple(row[name] for name in columns or row) for row in rows]


def snapshot_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each file under ``folder``, keyed by relative path."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}
