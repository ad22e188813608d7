"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage and survives executor loss. Each application creates one
directory for all its scratch tables, which is deleted on exit. Most tables are deleted much
earlier, when their enclosing ``scratch_scope`` exits.
"""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from nextread.sources import files

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
# Scratch tables are mostly IDs, which zstd compresses far better than the default, Snappy.
_COMPRESSION = "zstd"

_app_scratch_roots: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[list["ScratchTable"] | None] = ContextVar(
    "scratch_scope", default=None
)


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made Spark's checkpoint folder if none is.

    Only a single-machine session may leave the setting out; it then uses its warehouse folder.
    """
    sc = spark.sparkContext
    with _lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        active_dir = sc.getCheckpointDir()
        if not active_dir:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that executors share"
                )
            warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
            sc.setCheckpointDir(
                configured_dir or f"{warehouse_dir}/nextread-checkpoints"
            )
        return configured_dir or sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    checkpoint_dir = resolve_checkpoint_dir(spark).rstrip("/")
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if key not in _app_scratch_roots:
            root = f"{checkpoint_dir}/nextread-{uuid.uuid4().hex}"
            fs, hadoop_path = files.resolve_hadoop_path(spark, root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _app_scratch_roots[key] = root
    return f"{_app_scratch_roots[key]}/{label}-{uuid.uuid4().hex[:12]}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch directory."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_scratch_dir(spark, "output")
    )


class ScratchTable:
    """A DataFrame written to a new scratch directory, for loops that replace it each iteration.

    It is read back in its own session, or in the ``reader`` session if given. ``parts`` names an
    optional partition column, so that filters on it benefit from partition pruning.
    """

    def __init__(
        self,
        rows: DataFrame,
        label: str,
        reader: SparkSession | None = None,
        parts: str | None = None,
    ):
        self._spark = reader or rows.sparkSession
        self._path = new_scratch_dir(self._spark, label)
        writer = rows.write.option("compression", _COMPRESSION)
        (writer.partitionBy(parts) if parts else writer).parquet(self._path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._path)

    def drop(self) -> None:
        """Delete this table's directory."""
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame,
    label: str,
    reader: SparkSession | None = None,
    parts: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table in the current scope and return a scan of that table."""
    table = ScratchTable(rows, label, reader, parts)
    scope = _scope.get()
    if scope is not None:
        scope.append(table)
    return table.rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Drop the tables that ``materialize`` creates in a block or decorated function on exit.

    The block must write out its own result, since plans that read those tables fail afterwards.
    """
    token = _scope.set(tables := [])
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.drop()


def materialize_result(build_fn: Callable[[], DataFrame], label: str) -> DataFrame:
    """``materialize`` the result of ``build_fn`` and drop its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_fn(), label)
