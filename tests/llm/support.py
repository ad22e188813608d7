"""Helpers and synthetic text for the corpus operator tests."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, create_df

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}
DOCS_SCHEMA = "doc_id long, text string"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "two WORDS",
    "Ünï ÇODE\u00a0no-break \U0001f600 \ufeffmark İ\u212a end\x00nul\x1funit\x85next",
    "x" * 70_000,
    "same " * 20_000,
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random synthetic words. Different seeds are unlikely to share a long n-gram."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ro",
        "mi",
        "len",
        "ké",
        "su",
        "ba",
        "dor",
        "vi",
        "ñe",
        "po",
        "sha",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Return the output of ``generate_words`` as a space-separated string."""
    return " ".join(generate_words(seed, count))


def create_docs_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus one whose name needs quoting, each set to its own name."""
    return df.select("*", *(lit(name).alias(name) for name in (*column_names, "a.b c")))


def extra_columns_unchanged(row: dict, *column_names: str) -> bool:
    """Return whether the columns added by ``with_extra_columns`` still have their values."""
    return all(row[name] == name for name in (*column_names, "a.b c"))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries, indexed by the ``key`` column."""
    return {row[key]: row for row in df.toArrow().to_pylist()}


def read_rows(folder: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def write_corpus(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write all corpus tables as Parquet, leaving unspecified tables empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_corpus_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``folder``."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))
