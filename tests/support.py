"""Helpers for writing small tables and comparing results."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from tablemates.session import MAX_GROUP_ROWS
from tablemates.sources import files
from tablemates.sources.schemas import SCHEMAS

# Exercise large-scale code paths on small data: disable auto-broadcast joins and set the hot-key threshold to 12 rows.
CLUSTER_SCALE = {
    MAX_GROUP_ROWS: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


class Tables:
    """A directory of Parquet input tables, each registered as a DuckDB view."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            table_path = data_dir / f"{name}.parquet"
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            self._database.execute(f"CREATE VIEW {name} AS FROM '{pattern}'")

    @classmethod
    def write(cls, data_dir: Path, **tables: list[dict]) -> "Tables":
        """Write the given rows as Parquet. Missing values are null and omitted tables are empty."""
        for name in SCHEMAS:
            write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
        return cls(data_dir)

    def sql(self, query: str) -> pa.Table:
        return self._database.sql(query).to_arrow_table()

    def rows(self, query: str) -> list[tuple]:
        return rows(self.sql(query))

    def pandas(self, query: str) -> pd.DataFrame:
        return self.sql(query).to_pandas()


@cache
def arrow_schema(table: str) -> pa.Schema:
    columns = (
        SCHEMAS[table]
        .replace("ARRAY<INT>", "INT[]")
        .replace("ARRAY<", "")
        .replace(">>", ")[]")
    )
    columns = columns.translate(str.maketrans("<>:", "() ")).replace(
        "TIMESTAMP_NTZ", "TIMESTAMP"
    )
    return (
        duckdb.connect()
        .execute(f"CREATE TABLE t ({columns})")
        .sql("FROM t")
        .to_arrow_table()
        .schema
    )


def write_rows(path: Path, table: str, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema(table)), path)


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        result, key=lambda row: [(value is None, _sortable(value)) for value in row]
    )


def _sortable(value):
    if isinstance(value, float):
        return round(value, 7)
    return repr(value) if value is None or isinstance(value, list | dict) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = rows(actual), rows(expected)
    missing = Counter(map(repr, expected)) - Counter(map(repr, actual))
    unexpected = Counter(map(repr, actual)) - Counter(map(repr, expected))
    message = f"missing {list(missing)[:3]}, surplus {list(unexpected)[:3]}"
    assert len(actual) == len(expected), message
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, message


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@contextmanager
def stopped_before_commit(number: int = 1) -> Iterator[None]:
    """Inject a failure between the data write and the ``number``-th commit, and assert that the block raises it."""
    create_text = files.create_text
    remaining = iter(range(number - 1, -1, -1))

    def create_text_or_fail(*args):
        if not next(remaining, 0):
            raise RuntimeError("stopped for the test")
        create_text(*args)

    with mock.patch.object(files, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def recorded_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Capture, per session, the physical plan of each DataFrame written to Parquet or checkpointed in the block."""
    plans = defaultdict(list)
    write = DataFrameWriter.parquet
    checkpoint = ClassicFrame.checkpoint

    def with_plan_capture(method, get_df):
        def wrapper(instance, *args, **kwargs):
            df = get_df(instance)
            plans[df.sparkSession].append(
                df._jdf.queryExecution().executedPlan().toString()
            )
            return method(instance, *args, **kwargs)

        return wrapper

    with (
        mock.patch.object(
            DataFrameWriter,
            "parquet",
            with_plan_capture(write, lambda writer: writer._df),
        ),
        mock.patch.object(
            ClassicFrame, "checkpoint", with_plan_capture(checkpoint, lambda df: df)
        ),
    ):
        yield plans


def spy_on(monkeypatch, module, name: str, measure: Callable) -> list:
    """Patch a module's function and return a list that records ``measure(result, *args)`` for each call."""
    original, measurements = getattr(module, name), []

    def wrapper(*args, **kwargs):
        measurements.append(measure(result := original(*args, **kwargs), *args))
        return result

    monkeypatch.setattr(module, name, wrapper)
    return measurements


def make_table_df(spark, table: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Missing values are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema(table)), SCHEMAS[table]
    )


def make_df(spark, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))
