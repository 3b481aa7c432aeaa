"""Tests for toxicity scoring. The "insults" and "groups" are made-up placeholders."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from recoloom.llm import queries, toxicity
from tests.llm.corpora import (
    documents,
    collect_sorted_by_doc_id,
    generate_text,
    create_dataframe,
)

# XOR pattern: each word appears equally often in both classes, so a linear model cannot separate them.
PAIRS = [
    ("grub", "orcs", 1),
    ("grub", "soil", 0),
    ("muck", "soil", 1),
    ("muck", "orcs", 0),
]


def test_margins_match_factorization_machine_formula():
    rng = np.random.default_rng(0)
    model = toxicity.ToxicityModel(
        np.arange(6), rng.normal(size=1), rng.normal(size=6), rng.normal(size=(6, 3))
    )
    x = rng.random(6)
    interaction_term = sum(
        x[i] * x[j] * model.vectors[i] @ model.vectors[j]
        for i in range(6)
        for j in range(i)
    )
    assert model.margins(x[None]) == pytest.approx(
        model.bias + x @ model.weights + interaction_term
    )


def test_learns_pairwise_term_interactions(spark):
    def make_text(doc_id):
        return (
            f"{PAIRS[doc_id % 4][0]} {generate_text(10, doc_id)} {PAIRS[doc_id % 4][1]}"
        )

    labels_df = create_dataframe(
        spark, "labels", [(n, None, PAIRS[n % 4][2]) for n in range(400)]
    )
    docs_df = documents(spark, [make_text(n) for n in range(400)])
    model = toxicity.fit_toxicity_model(
        docs_df, labels_df, toxicity.TrainingConfig(frequent_examples=100)
    )
    test_texts = pa.array([make_text(n) for n in range(400, 600)])
    test_labels = np.array([pair[2] for pair in PAIRS] * 50)
    assert np.mean((model.scores(test_texts).to_numpy() > 0.5) == test_labels) == 1
    assert (
        np.mean(
            (
                model._replace(vectors=0 * model.vectors).scores(test_texts).to_numpy()
                > 0.5
            )
            == test_labels
        )
        <= 0.75
    )


def test_scores_fall_back_to_prior_without_usable_labels(spark):
    docs_df = documents(spark, [None, "", "some words"])
    model = toxicity.fit_toxicity_model(
        docs_df,
        create_dataframe(spark, "labels", [(0, 1, None), (None, 1, 1), (77, 1, 1)]),
    )
    assert [
        row["toxicity"]
        for row in collect_sorted_by_doc_id(toxicity.score_toxicity(docs_df, model))
    ] == pytest.approx([0.1] * 3)


def test_held_out_f1_score_on_sample_data(spark, larger_sample_dir, sample_labels):
    results = collect_sorted_by_doc_id(
        queries.toxicity_scores(spark, larger_sample_dir)
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in results
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in results
    )
    eval_rows = [
        row for row in results if row["held_out"] and row["doc_id"] in sample_labels
    ]
    outcomes = [
        row["predicted"] + sample_labels[row["doc_id"]]["toxic"] for row in eval_rows
    ]
    assert 2 * outcomes.count(2) / (2 * outcomes.count(2) + outcomes.count(1)) >= 0.7
