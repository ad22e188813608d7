"""Input table readers with explicit schemas and schema validation."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import StructType

from nextread.session import run_concurrently
from nextread.sources import files

SCHEMAS = {
    "impressions": "seq bigint, user_id bigint, item_id bigint, timespent int, reaction int",
    "item_meta": "item_id bigint, source_id bigint, embeddings array<float>",
    "target_users": "user_id bigint",
    "fresh_items": "item_id bigint",
    "main_candidates": "user_id bigint, item_id bigint, score double",
    "extra_candidates": "user_id bigint, item_id bigint, score double",
    "rec_responses": "response_id bigint, user_id bigint, served_at timestamp, body string",
    "scored_lists": "user_id bigint, item_ids string, scores string",
    "feed_events": (
        "received_at timestamp, event_time timestamp, entity_id string, target_entity_id string,"
        " event string, entity_type string, target_entity_type string"
    ),
    "ranker_trees": (
        "tree_id bigint, features array<string>, thresholds array<double>,"
        " missing_left array<boolean>, left_child array<int>, right_child array<int>,"
        " leaf_values array<double>"
    ),
}

# For each declared type, the stored types that the Parquet reader can losslessly upcast to it.
_SAFE_UPCASTS = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("float",),
    "timestamp": ("timestamp_ntz",),
}


class InvalidInputError(ValueError):
    """Raised when an input violates a constraint that the jobs rely on."""


def require_completion_markers(spark: SparkSession, folder: str, *markers: str) -> None:
    """Raise unless an upstream job's output has its completion markers, which are written last."""
    for marker in markers:
        if not files.exists(spark, f"{folder}/{marker}"):
            raise InvalidInputError(
                f"{folder} is missing or incomplete: it has no {marker}"
            )


def read_validated(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with ``schema``; raise if a column is missing or has an incompatible type."""
    actual_types = dict(spark.read.parquet(path).dtypes)
    errors = []
    for field in StructType.fromDDL(schema):
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected and actual not in _SAFE_UPCASTS.get(expected, ()):
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise InvalidInputError(f"{path}: {'; '.join(errors)}")
    return spark.read.schema(schema).parquet(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the path, length and modification time of each file under ``path``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.drop("content")


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, removed or modified."""
    if not files.is_folder(spark, path):
        return files.describe_file(spark, path)
    return str(list_files(spark, path).agg(bit_xor(xxhash64("*"))).first()[0])


class Inputs:
    """Input tables at ``<folder>/<name>.parquet``, each schema-validated on first use.

    ``until_seq`` truncates the impression log at that ``seq`` for a point-in-time view.
    ``shown_by_seq`` restricts fresh items to those with an impression at or before that ``seq``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        until_seq: int | None = None,
        shown_by_seq: int | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._until_seq = until_seq
        self._shown_by_seq = shown_by_seq
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Return a table as stored, without any filtering."""
        if name not in self._tables:
            self._tables[name] = read_validated(
                self.spark, self.path(name), SCHEMAS[name]
            )
        return self._tables[name]

    def check(self, *names: str) -> None:
        """Validate the schemas of several tables concurrently, so a job can fail fast."""
        run_concurrently(self.spark, *[partial(self.table, name) for name in names])

    def version(self, name: str) -> str:
        """Validate a table's schema and return a fingerprint that changes when the table does."""
        self.table(name)
        cutoff_seq = {
            "impressions": self._until_seq,
            "fresh_items": self._shown_by_seq,
        }.get(name)
        return f"{name}:{fingerprint_files(self.spark, self.path(name))}:{cutoff_seq}"

    def versions(self, *names: str) -> list[str]:
        """Return the ``version`` of each named table."""
        return run_concurrently(
            self.spark, *[partial(self.version, name) for name in names]
        )

    def claim(self, folder: str, *names: str) -> None:
        """Pin a directory to these tables' current versions; raise if it was built from others.

        Use this for state loaded from full tables in named batches: a rerun on changed tables
        would otherwise skip their batches as already committed.
        """
        path = f"{folder}/_inputs.json"
        versions = self.versions(*names)
        if not files.exists(self.spark, path):
            files.publish_json(self.spark, path, versions)
        elif files.read_json(self.spark, path) != versions:
            raise InvalidInputError(
                f"{folder} was built from other inputs; use a new output folder"
            )

    def until(self, seq: int) -> "Inputs":
        """Return these inputs with the impression log truncated at ``seq``."""
        return Inputs(self.spark, self.folder, seq)

    def before_newest_tenth(self) -> tuple["Inputs", DataFrame]:
        """Hold out the last 10% of the log's ``seq`` range; return the inputs and holdout rows."""
        return self.until(self._last_old_seq), self.log.filter(
            col("seq") > self._last_old_seq
        )

    def with_older_fresh_items(self) -> "Inputs":
        """Return these inputs with only fresh items shown before the last 10% of the ``seq`` range."""
        return Inputs(self.spark, self.folder, self._until_seq, self._last_old_seq)

    @property
    def _last_old_seq(self) -> int:
        return 9 * self.last_seq // 10

    @cached_property
    def log(self) -> DataFrame:
        """The impression log, truncated at ``until_seq`` if set."""
        impressions_df = self.table("impressions")
        return (
            impressions_df
            if self._until_seq is None
            else impressions_df.filter(col("seq") <= self._until_seq)
        )

    @cached_property
    def last_seq(self) -> int:
        """The log's maximum ``seq``, used as the current time, or 0 if the log is empty."""
        return self.log.agg(F.max("seq")).first()[0] or 0

    @property
    def items(self) -> DataFrame:
        """Item metadata."""
        return self.table("item_meta")

    @property
    def targets(self) -> DataFrame:
        """The distinct users to generate recommendations for."""
        return self.table("target_users").distinct()

    @property
    def fresh(self) -> DataFrame:
        """The distinct items eligible for recommendation to target users."""
        fresh_df = self.table("fresh_items").distinct()
        if self._shown_by_seq is None:
            return fresh_df
        shown_df = (
            self.log.filter(col("seq") <= self._shown_by_seq)
            .select("item_id")
            .distinct()
        )
        return fresh_df.join(shown_df, "item_id", "left_semi")
