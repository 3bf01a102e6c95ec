"""Helpers for building small test inputs and comparing results with reference SQL."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.types import StructType

from weirhouse.sources.raw import FILE_SCHEMA
from weirhouse.sources.tables import create_local_dataframe


def export(spark: SparkSession, columns: str, *rows: Sequence) -> DataFrame:
    """Build a raw export DataFrame with a 1-based ``row_no`` and a string column for each space-separated name."""
    schema = ", ".join(
        ["row_no bigint", *[f"`{name}` string" for name in columns.split()]]
    )
    return create_local_dataframe(
        spark, [(row_no, *row) for row_no, row in enumerate(rows, start=1)], schema
    )


def records(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing fields with null."""
    return create_local_dataframe(
        spark,
        [[row.get(name) for name in StructType.fromDDL(schema).names] for row in rows],
        schema,
    )


def make_files_df(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    """Build a DataFrame of files from a mapping of path to content."""
    modified_at = datetime(2024, 1, 1, tzinfo=UTC)
    return create_local_dataframe(
        spark,
        [(path, modified_at, content) for path, content in contents.items()],
        FILE_SCHEMA,
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of a Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_folder_contents(folder: Path | str) -> dict[str, bytes]:
    """Recursively read all files in a folder, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(tuple(row.values()) for row in selected_df.toArrow().to_pylist())


def run_duckdb_query(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual_df: DataFrame, expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    if expected:
        assert actual_df.columns == list(expected[0])
    actual_rows = collect_sorted_tuples(actual_df)
    expected_rows = _sort_rows(tuple(row.values()) for row in expected)
    mismatch = next(
        (
            pair
            for pair in zip(actual_rows, expected_rows)
            if not all(map(_values_equal, *pair))
        ),
        None,
    )
    assert mismatch is None, f"got {mismatch[0]}, expected {mismatch[1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows the Parquet scan outputs after predicate pushdown."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage in the ``with`` block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages.extend(
        map(
            jvm_sc.statusStore().lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )
    assert stages


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that increments on every row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.where(
            udf(lambda: read_counter.add(1) or True, "boolean").asNondeterministic()()
        ),
        read_counter,
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, datetime):
            return (1, value.replace(tzinfo=value.tzinfo or UTC))
        if isinstance(value, float):
            return (1, round(value, 6))
        return (1, value) if isinstance(value, int | Decimal | str) else (1, str(value))

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
