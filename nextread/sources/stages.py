"""Stage outputs cached across runs, so that an interrupted run resumes where it left off."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nextread.sources import files
from nextread.sources.inputs import require_completion_markers
from nextread.sources.scratch import scratch_scope
from nextread.sources.sinks import write_table

logger = logging.getLogger(__name__)

_COMPLETION_MARKER = "_FINISHED.json"


@dataclass
class Stage:
    """A completed stage: its output path, its report, and whether it came from an earlier run."""

    spark: SparkSession
    path: str
    version: str
    report: Any
    reused: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Stage":
        """Load the completed stage at ``path``; raise if it is missing or incomplete."""
        require_completion_markers(spark, path, _COMPLETION_MARKER)
        return cls(
            spark,
            path,
            **files.read_json(spark, f"{path}/{_COMPLETION_MARKER}"),
            reused=True,
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The output table of a stage created by ``StageStore.table``."""
        schema = StructType.fromJson(self.report)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)


class StageStore:
    """Caches each stage's output at ``<folder>/<name>/<hash of its dependencies>``.

    A stage is complete only once its completion marker, which is written last, exists. Changes to
    inputs, settings or upstream stages change the hash, so stale results are never reused.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.finished: dict[str, Stage] = {}

    def path(self, name: str, depends_on: Sequence[Any]) -> str:
        """Return a stage's output path, given its upstream stages, input versions and settings."""
        cache_key = [
            dep.version if isinstance(dep, Stage) else dep for dep in depends_on
        ]
        return f"{self.folder}/{name}/{hashlib.sha256(repr(cache_key).encode()).hexdigest()[:16]}"

    def run(
        self, name: str, depends_on: Sequence[Any], write_fn: Callable[[str], Any]
    ) -> Stage:
        """Call ``write_fn(path)`` unless the stage is complete; its result becomes the report."""
        path = self.path(name, depends_on)
        reused = files.exists(self.spark, f"{path}/{_COMPLETION_MARKER}")
        logger.info("stage %s: %s %s", name, "reusing" if reused else "computing", path)
        if not reused:
            with scratch_scope():
                marker = {"version": uuid.uuid4().hex, "report": write_fn(path)}
            files.publish_json(self.spark, f"{path}/{_COMPLETION_MARKER}", marker)
        self.finished[name] = replace(Stage.load(self.spark, path), reused=reused)
        return self.finished[name]

    def table(
        self,
        name: str,
        depends_on: Sequence[Any],
        build_fn: Callable[[], DataFrame],
        sink: Callable[[DataFrame, str], DataFrame] = write_table,
    ) -> Stage:
        """Run or reuse a stage whose output is a single Parquet table."""
        return self.run(
            name, depends_on, lambda path: sink(build_fn(), path).schema.jsonValue()
        )
