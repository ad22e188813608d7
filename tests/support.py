"""Helpers shared by the tests."""

import io
import os
import tracemalloc
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextread.sources import files
from nextread.sources.inputs import SCHEMAS


class Stopped(Exception):
    """Raised to simulate a killed job."""


def get_sample_folder(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def create_arrow_table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(tuple(row) for row in df.collect())


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a DataFrame to pandas, with NumPy arrays as the values of array columns."""
    return df.toArrow().to_pandas()


def collect_vectors_by_id(df: DataFrame) -> pd.DataFrame:
    """Collect (id, vector) rows into a matrix of doubles, indexed by ascending id."""
    ids, vectors = zip(*collect_sorted(df), strict=True)
    return pd.DataFrame(vectors, index=ids)


def collect_user_item_pairs(pdf: pd.DataFrame) -> set[tuple[int, int]]:
    """Return the distinct (user_id, item_id) pairs."""
    return set(zip(pdf.user_id, pdf.item_id, strict=True))


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan if ``df`` has been collected, otherwise the initial plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the shuffle records and bytes written across all its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Run ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def write_inputs(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write the given input tables, creating empty ones for any others missing from the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            pq.write_table(create_arrow_table(tables.get(name, []), schema), path)
    return str(folder)


def read_input(folder: str, name: str) -> pd.DataFrame:
    """Read an input table into pandas."""
    return pd.read_parquet(Path(folder, f"{name}.parquet"))


def get_modification_times(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file and directory under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def read_clean_vectors(folder: str) -> pd.DataFrame:
    """Read the first 64 embedding dimensions of each article, indexed by ascending id.

    Missing and non-finite values are replaced with 0.
    """
    items = read_input(folder, "item_meta").sort_values("item_id")
    matrix = np.zeros((len(items), 64))
    for row, embedding in zip(matrix, items.embeddings, strict=True):
        if embedding is not None:
            row[: len(embedding)] = embedding[:64]
    return pd.DataFrame(
        np.nan_to_num(matrix, posinf=0, neginf=0), index=items.item_id.to_numpy()
    )


def run_concurrently(steps: Mapping[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run slow, independent steps in a thread pool.

    Small Spark jobs spend most of their time waiting, so this saves minutes.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(step) for name, step in steps.items()}


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session options, restoring them on exit."""
    original_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_commit(table: str, number: int) -> Iterator[None]:
    """Simulate a crash after ``table`` writes the data for batch ``number``, before it commits."""
    original_publish = files.publish_json

    def publish_or_raise(spark: SparkSession, path: str, content: object) -> None:
        if path.endswith(f"/{table}/commits/{number:09d}.json"):
            raise Stopped
        original_publish(spark, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "publish_json", publish_or_raise)
        yield


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference SQL from its ``_sql`` module, or None if it has none."""
    module = f"{job.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), f"{job.__name__.upper()}_SQL", None
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = pa.table(
        [expected[f.name].cast(f.type) for f in actual.schema], actual.column_names
    )
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    actual_np = actual.drop_null().to_numpy()
    expected_np = expected.drop_null().to_numpy()
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_np, expected_np, rtol=1e-9, atol=1e-12, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_np, expected_np, err_msg=name)
