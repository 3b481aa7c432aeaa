"""Queries that run each corpus operator on the full tables of a data directory, returning one row per document or page."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from recoloom.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    pii,
    quality,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from recoloom.llm.corpus import read_table
from recoloom.operators.lineage import new_work_dir

FOLDS = 4
HELD_OUT_FOLD = 2
TOXICITY_THRESHOLD = 0.3


def _is_held_out() -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % FOLDS)
        .eqNullSafe(HELD_OUT_FOLD)
        .alias("held_out")
    )


def _span_report(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Build report columns: a count per base kind, a digest of those spans, and all spans serialized as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def serialize(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    return [
        *counts,
        sha2(serialize(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize(spans_col).alias("spans"),
    ]


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate email and IP addresses, card and phone numbers, and context-cued identifiers in each document."""
    scanned_docs = pii.find_personal_data(read_table(spark, sf_dir, "documents"))
    return scanned_docs.select(
        "doc_id",
        *_span_report("personal_data", [parser.kind for parser in pii.FORMAT_PARSERS]),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items match."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    )
    score = col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out(),
        score.alias("score"),
        (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's license notices, their spans, and the permitted use."""
    spans = transform(
        "notices",
        lambda notice: concat_ws(
            ":", notice["license"], notice["start"], notice["end"]
        ),
    )
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        size("notices").cast("long").alias("n_notices"),
        array_join(sort_array(array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        "license_use",
        array_min("notices.containment").alias("min_containment"),
        array_join(spans, ",").alias("spans"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate credentials in each document and count those that look live, treating its source as the owner."""
    scanned_docs = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))
    base_kinds = [
        detector.kind for detector in secret_scan.DETECTORS if not detector.tentative
    ]
    n_live = (
        size(F.filter("secrets", lambda secret: secret["verdict"] == "live"))
        .cast("long")
        .alias("n_live")
    )
    verdicts = array_join("secrets.verdict", ",").alias("verdicts")
    return scanned_docs.select(
        "doc_id", *_span_report("secrets", base_kinds), n_live, verdicts
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out fold."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id",
        _is_held_out(),
        "lang_pred",
        col("lang_score").alias("score"),
        "ambiguous",
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive and read the records back from its bundles."""
    archive_dir = new_work_dir(spark, "warc")
    warc.write_archive(
        read_table(spark, sf_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality metrics, distances from its language reference, and whether it is kept."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed_docs = quality.assess_quality(read_table(spark, sf_dir, "documents"))
    return assessed_docs.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and of the decoded text."""
    encoded_docs = bpe.encode_with_checksums(
        read_table(spark, sf_dir, "documents"), bpe.Tokenizer(), keep_ids=False
    )
    return encoded_docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
