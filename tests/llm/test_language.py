from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from recoloom.llm import language, queries
from tests.llm.corpora import (
    documents,
    collect_sorted_by_doc_id,
    generate_text,
    create_dataframe,
)

ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzαβγδεабвгд"[3 * n : 3 * n + 8] for n in range(9)
}


def make_language_model(codewords, bit_weights):
    return language.LanguageModel(
        list("abcd"),
        codewords,
        bit_weights / bit_weights.sum(axis=1, keepdims=True),
        None,
    )


@pytest.fixture(scope="module")
def nine_languages(spark):
    rows = [
        (n, generate_text(40, n, letters=ALPHABETS[lang]), lang)
        for n, lang in enumerate(list(ALPHABETS) * 30)
    ]
    edge_case_rows = [
        (900, None, "empty"),
        (901, "123", "digits"),
        (902, "no language", None),
        (None, *rows[0][1:]),
        rows[1],
    ]
    return language.fit_language_model(
        create_dataframe(spark, "documents", rows + edge_case_rows),
        language.TrainingConfig(examples_per_language=20),
    )


@pytest.mark.parametrize(
    ("languages", "least"), [(2, 1), (4, 4), (7, 32), (8, 24), (200, 14)]
)
def test_codewords_meet_minimum_hamming_distance(languages, least):
    assert (
        min(
            (left != right).sum()
            for left, right in combinations(language.generate_codewords(languages), 2)
        )
        >= least
    )


def test_corrects_any_single_bit_error():
    codewords = language.generate_codewords(4)
    for lang_index, codeword in enumerate(codewords):
        margins = 3.0 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert set(
            make_language_model(codewords, np.ones(codewords.shape))
            .decode(margins)
            .argmax(axis=1)
        ) == {lang_index}


def test_decode_downweights_unreliable_bits_per_language():
    codewords = language.generate_codewords(4)
    margins = 3.0 * codewords[0]
    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    margins[flipped_bits] *= -1.1
    bit_weights = np.ones(codewords.shape)
    assert (
        make_language_model(codewords, bit_weights).decode(margins[None]).argmax() != 0
    )
    bit_weights[0, flipped_bits] = 0.5
    assert (
        make_language_model(codewords, bit_weights).decode(margins[None]).argmax() == 0
    )


def test_classifies_unseen_texts_and_flags_mixed_languages_as_ambiguous(nine_languages):
    assert nine_languages.languages == list(ALPHABETS)
    texts = [
        generate_text(400, 1000 + n, letters=letters)
        for n, letters in enumerate(ALPHABETS.values())
    ]
    *monolingual_rows, mixed_row = nine_languages.predict(
        pa.array([*texts, " ".join(texts)])
    ).to_pylist()
    assert [(row["lang_pred"], row["ambiguous"]) for row in monolingual_rows] == [
        (lang, False) for lang in ALPHABETS
    ]
    assert mixed_row["ambiguous"]


def test_prediction_uses_full_text_and_is_independent_of_other_rows(
    spark, nine_languages
):
    long_text = f"{generate_text(2000, 1, letters=ALPHABETS['l0'])} {generate_text(100_000, 2, letters=ALPHABETS['l5'])}"
    docs_df = documents(spark, [None, "", "1 😀 ½", "ab", long_text, "ab"])
    results = collect_sorted_by_doc_id(
        language.identify_language(docs_df, nine_languages)
    )
    [single_prediction] = nine_languages.predict(pa.array(["ab"])).to_pylist()
    assert [(row["lang_pred"], row["lang_score"]) for row in results[:3]] == [
        ("und", 0)
    ] * 3
    assert results[4]["lang_pred"] == "l5"
    assert (
        results[3]["lang_score"]
        == results[5]["lang_score"]
        == single_prediction["lang_score"]
    )


@pytest.mark.parametrize(("lang", "expected"), [("en", ("en", 1)), (None, ("und", 0))])
def test_handles_one_or_zero_training_languages(spark, lang, expected):
    docs_df = create_dataframe(spark, "documents", [(1, "some words", lang)])
    [row] = collect_sorted_by_doc_id(
        language.identify_language(docs_df, language.fit_language_model(docs_df))
    )
    assert (row["lang_pred"], row["lang_score"]) == expected


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir, sample_documents):
    labels_by_id = {
        document["doc_id"]: document["lang"] for document in sample_documents
    }
    held_out_rows = [
        row
        for row in collect_sorted_by_doc_id(
            queries.language_predictions(spark, larger_sample_dir)
        )
        if row["held_out"]
    ]
    assert (
        np.mean(
            [row["lang_pred"] == labels_by_id[row["doc_id"]] for row in held_out_rows]
        )
        >= 0.98
    )
