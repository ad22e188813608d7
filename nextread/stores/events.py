"""Event store holding deduplicated valid feed events and a quarantine table of invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from nextread.operators.feed import EVENT_KEY, get_invalid_rows, get_valid_events
from nextread.operators.joins import join_lookup, union_all
from nextread.session import run_concurrently
from nextread.sources import files
from nextread.sources.batch_tables import AppendTable, KeyedTable
from nextread.sources.inputs import SCHEMAS, fingerprint_files

_EVENT_SCHEMA = "user_id bigint, item_id bigint, event string, event_time timestamp, first_received timestamp"
# ``raw_line`` is the corrupt-record column: it is set only for lines that could not be parsed.
_LINE_SCHEMA = f"{SCHEMAS['feed_events']}, raw_line string"
# Maps feed column names to their field names in exported events.
_EXPORT_FIELD_NAMES = {
    "event_time": "eventTime",
    "entity_id": "entityId",
    "target_entity_id": "targetEntityId",
    "entity_type": "entityType",
    "target_entity_type": "targetEntityType",
}
_FILE_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"


class EventStore:
    """Deduplicates redelivered events, however late, and keeps the earliest arrival time."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self.events = KeyedTable(
            spark, f"{base_dir}/events", _EVENT_SCHEMA, EVENT_KEY, "event_time"
        )
        self.quarantine = AppendTable(
            spark, f"{base_dir}/quarantine", f"{_LINE_SCHEMA}, problem string"
        )
        self._imported = AppendTable(spark, f"{base_dir}/imported_files", _FILE_SCHEMA)

    def add(self, batch_id: str, feed: DataFrame) -> None:
        """Merge a batch of feed rows; batches may arrive in any order."""
        if "raw_line" not in feed.columns:
            feed = feed.withColumn("raw_line", lit(None).cast("string"))
        parsed = feed.filter(col("raw_line").isNull())
        malformed = feed.filter(col("raw_line").isNotNull()).withColumn(
            "problem", lit("bad_json")
        )
        valid_events = get_valid_events(parsed).withColumnRenamed(
            "received_at", "first_received"
        )
        min_received = F.min("first_received").alias("first_received")
        run_concurrently(
            self._spark,
            lambda: self.quarantine.append(
                batch_id, union_all([get_invalid_rows(parsed), malformed])
            ),
            lambda: self.events.merge(batch_id, valid_events, min_received),
        )

    def import_deliveries(self, input_dir: str) -> None:
        """Ingest each JSON Lines file or subdirectory of ``input_dir`` as a separate batch."""
        for name in files.list_names(self._spark, input_dir):
            self.import_delivery(f"{input_dir}/{name}")

    def import_delivery(self, path: str) -> None:
        """Ingest a JSON Lines file, or all files under a directory, as one batch.

        Lines may use the feed schema or the export schema. For exported events, ``received_at``
        defaults to the file's modification time. On re-import, only new or changed files are added.
        """
        batch_id = f"{path.rstrip('/').rpartition('/')[2]}@{fingerprint_files(self._spark, path)}"
        if self._imported.has(batch_id):
            return
        options = {"columnNameOfCorruptRecord": "raw_line", "timeZone": "UTC"}
        reader = self._spark.read.options(recursiveFileLookup=True, **options)
        schema = StructType.fromDDL(_LINE_SCHEMA)
        metadata_cols = self._imported.schema.names
        columns = {name: col(name) for name in schema.names}
        for name, export_name in _EXPORT_FIELD_NAMES.items():
            schema.add(export_name, schema[name].dataType)
            columns[name] = coalesce(name, export_name)
        exported_at = when(
            col("eventTime").isNotNull(), col("_metadata.file_modification_time")
        )
        columns["received_at"] = coalesce("received_at", exported_at)
        columns |= {name: col(f"_metadata.{name}") for name in metadata_cols}
        records = reader.json(path, schema).select(
            *[columns[name].alias(name) for name in columns]
        )
        new_records = join_lookup(
            records, self._imported.read(), metadata_cols, "left_anti"
        )
        self.add(batch_id, new_records)
        self._imported.append(batch_id, new_records.select(metadata_cols).distinct())
