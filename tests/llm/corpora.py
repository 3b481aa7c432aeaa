"""Helpers for building small test corpora. All texts, names and credentials in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import records

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "in"],
    "de": ["der", "die", "und", "von", "mit"],
}


def generate_text(
    num_words: int, seed: int, lang: str = "en", letters: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random text in which about 30% of the words are function words."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(num_words)
    )
    return " ".join(
        rng.choice(FUNCTION_WORDS[lang]) if rng.random() < 0.3 else word
        for word in random_words
    )


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling omitted trailing values with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def create_dataframe(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of English documents from a single source, with IDs starting at 0."""
    return create_dataframe(
        spark,
        "documents",
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def collect_sorted_by_doc_id(df: DataFrame) -> list[dict]:
    return sorted(records(df), key=lambda row: row["doc_id"])
