"""Tests for quality filtering. The low-quality texts are intentionally corrupted."""

import math
import random

import pytest
from pyspark.sql.functions import col

from recoloom.llm import quality, queries
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    collect_sorted_by_doc_id,
    generate_text,
    create_dataframe,
)
from tests.support import records

CLEAN_DOCUMENTS = [
    (n, generate_text(300, n, lang), lang) for n, lang in enumerate(["en", "de"] * 20)
]


def extract_quality_counts(rows):
    return [
        {name: row[name] for name in plain.compute_quality_counts("")} for row in rows
    ]


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(5)
    fragments = [
        "a",
        "b",
        "a b ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        " ",
        "😀",
        "#|<",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 5,
        "a " * 6,
        f"{generate_text(60_000, 1)}\n" * 2,
    ]
    results = collect_sorted_by_doc_id(quality.assess_quality(documents(spark, texts)))
    assert extract_quality_counts(results) == [
        plain.compute_quality_counts(text) for text in texts
    ]
    assert not any(row["kept"] and row["base_failed"] for row in results)


def test_base_rules_at_threshold_boundaries(spark):
    def make_distinct_words(count):
        return " ".join(f"w{n}" for n in range(count))

    texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        f"a b c d e {make_distinct_words(40)} a b c d e",
        f"a b c d e {make_distinct_words(39)} a b c d e",
    ]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_doc_id(
            quality.filter_by_quality(documents(spark, texts))
        )
    ] == [1, 2]


def test_divergence_rejects_corrupted_but_keeps_short_mislabelled_and_rare_language_texts(
    spark,
):
    text = generate_text(300, 99)
    cases = [
        (text, "en", True),
        (text.upper(), "en", False),
        (text.replace(" ", "| "), "en", False),
        (" ".join(word for word in text.split() if len(word) > 4), "en", False),
        (generate_text(12, 98).upper(), "en", True),
        (text, "de", True),
        (text, None, True),
        (text.upper(), None, False),
        (text.upper(), "rare", True),
    ]
    rows = CLEAN_DOCUMENTS + [
        (100 + n, text, lang) for n, (text, lang, _) in enumerate(cases)
    ]
    results = collect_sorted_by_doc_id(
        quality.assess_quality(create_dataframe(spark, "documents", rows))
    )
    assert not any(row["base_failed"] for row in results)
    assert [row["kept"] for row in results] == [True] * len(CLEAN_DOCUMENTS) + [
        should_keep for *_, should_keep in cases
    ]
    assert [row["reference_lang"] for row in results[-5:-2]] == [None, "en", "en"]


@pytest.mark.parametrize("copies", [10, 200])
def test_corrupted_duplicates_do_not_bias_reference_distributions(
    spark, no_broadcasts, copies
):
    docs_df = create_dataframe(
        spark,
        "documents",
        CLEAN_DOCUMENTS
        + [(100 + n, generate_text(300, 7).upper(), "en") for n in range(copies)],
    )
    references = {row["lang"]: row for row in records(quality.fit_references(docs_df))}
    assert sorted(entry["bin"] for entry in references["en"]["words"]) == [
        "and",
        "in",
        "of",
        "the",
        "to",
    ]
    assert references["en"]["characters"] == [{"bin": "plain", "share": 1.0}]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_doc_id(quality.filter_by_quality(docs_df))
    ] == list(range(len(CLEAN_DOCUMENTS)))


def test_keeps_clean_documents_when_near_duplicates_dominate_a_language(
    spark, sample_documents, sample_labels
):
    high_quality_docs = [
        d
        for d in sample_documents
        if d["lang"] == "de" and sample_labels.get(d["doc_id"], {}).get("quality")
    ]
    texts = [
        document["text"]
        for document in high_quality_docs
        if 150 < len(document["text"].split()) < 1000
    ]
    near_duplicates = [f"{texts[0]} variant{n}" for n in range(200)]
    results = collect_sorted_by_doc_id(
        quality.assess_quality(documents(spark, texts + near_duplicates))
    )
    assert all(
        row["kept"] and row["word_distance"] is not None
        for row in results
        if not row["base_failed"]
    )


@pytest.mark.parametrize(
    ("own", "reference", "expected"),
    [
        ({"a": 0.5, "b": 0.2}, {"a": 0.5, "b": 0.2}, 0.0),
        ({"b": 1.0}, {"a": 1.0}, 1.0),
        ({"a": 0.5, "z": 0.1}, {"a": 1.0}, math.sqrt(1.5 - 0.75 * math.log2(3))),
        ({"a": 1.0}, {}, None),
    ],
)
def test_jensen_shannon_distance(spark, own, reference, expected):
    histogram_type = "array<struct<bin: string, share: double>>"
    pair_df = spark.createDataFrame(
        [(list(own.items()), list(reference.items()))],
        f"own {histogram_type}, reference {histogram_type}",
    )
    assert pair_df.select(
        quality.jensen_shannon_distance(col("own"), col("reference"))
    ).first()[0] == pytest.approx(expected)


def test_query_agrees_with_sample_labels(
    spark, larger_sample_dir, sample_documents, sample_labels
):
    results = collect_sorted_by_doc_id(
        queries.quality_verdicts(spark, larger_sample_dir)
    )
    texts_by_id = {
        document["doc_id"]: document["text"] for document in sample_documents
    }
    assert extract_quality_counts(results) == [
        plain.compute_quality_counts(texts_by_id[row["doc_id"]]) for row in results
    ]
    eval_rows = [
        row
        for row in results
        if row["doc_id"] in sample_labels and not row["base_failed"]
    ]
    high_quality_kept, low_quality_kept = (
        [
            row["kept"]
            for row in eval_rows
            if sample_labels[row["doc_id"]]["quality"] == label
        ]
        for label in (1, 0)
    )
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.1 * len(low_quality_kept)
