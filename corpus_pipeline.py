"""From raw documents to token ids for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the SparkSession, the output of the previous stage, and the data directory.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from recoloom.llm import bpe, decontamination, quality, secret_scan, simhash
from recoloom.llm.corpus import read_table
from recoloom.operators.lineage import new_work_dir
from recoloom.session import build_session
from recoloom.sources.files import list_complete_datasets


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or don't match their declared language.

    Null and empty texts are dropped. Other rows are evaluated on their full text, and those that pass are
    unchanged, including nulls, duplicates and extra columns. Empty input returns an empty result.
    """
    return quality.filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    The full text is hashed, and null and empty texts form one cluster. Null ids sort last, and identical
    rows are reduced to one. Empty input returns an empty result.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    All other rows are unchanged, including null and empty texts, duplicates and extra columns. An empty
    benchmark drops nothing, and empty input returns an empty result.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace likely live credentials with a placeholder and recompute ``n_chars`` for the affected rows.

    Widely copied example credentials are not redacted. All rows are kept, including nulls, duplicates and
    extra columns. Null sources count as a single owner. Empty input returns an empty result.
    """
    return secret_scan.redact_secrets(
        docs, derived={"n_chars": length("text").cast("long")}
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the document id, token ids, token count and checksums for every row, including duplicates.

    Texts are not truncated, and null and empty texts have no tokens. Other columns are dropped.
    Empty input returns an empty result.
    """
    return bpe.encode_with_checksums(
        docs.select("doc_id", "text"), bpe.Tokenizer()
    ).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run_pipeline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the final output.

    Each stage is written as Parquet under ``out_dir``, by default a new directory in ``spark.checkpoint.dir``,
    and read back by the next. Nothing is overwritten: a rerun with the same ``out_dir`` resumes after the
    last completed stage.
    """
    out_dir = out_dir or new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{out_dir}/{name}"
        if not list_complete_datasets(spark, stage_dir):
            stage(spark, docs, data_dir).write.parquet(
                f"{stage_dir}/{uuid.uuid4().hex}"
            )
        docs = spark.read.parquet(
            f"{stage_dir}/{list_complete_datasets(spark, stage_dir)[0]}"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="folder for each stage's result")
    options = parser.parse_args()
    run_pipeline(build_session(), options.data, options.out).show()
