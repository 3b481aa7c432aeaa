import random
import re

import pyarrow as pa
import pytest

from recoloom.llm import licenses, queries
from recoloom.llm.batches import NormalizedTexts
from recoloom.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpora import documents, collect_sorted_by_doc_id, generate_text

TEMPLATE_INDEX = licenses.TemplateIndex()
LONGEST_TEMPLATE_BY_LICENSE = {
    template.license: template.text
    for template in sorted(TEMPLATES, key=lambda template: len(template.text))
}


def scan(*texts):
    return TEMPLATE_INDEX.scan(pa.array(texts)).to_pylist()


def test_lsh_banding_meets_target_recall_for_every_template():
    for template, banding in zip(TEMPLATES, TEMPLATE_INDEX.bandings):
        similarity = licenses.similarity_lower_bound(
            re.findall(r"[^\W_]+", template.text.lower())
        )
        assert banding.collision_probability(similarity) >= 1 - licenses.MISS_RATE


def test_each_template_yields_exactly_one_notice_at_every_alignment():
    for template in TEMPLATES:
        uppercase_text = template.text.upper()
        texts = [
            f"{generate_text(prefix_length, prefix_length)} {uppercase_text} {generate_text(suffix_length, 9)}"
            for prefix_length in range(4)
            for suffix_length in (0, 5)
        ]
        for text, [notice] in zip(texts, scan(*texts)):
            assert (notice["license"], notice["containment"]) == (template.license, 1.0)
            assert text[notice["start"] : notice["end"]] == uppercase_text.rstrip(".")


def test_indexed_scan_matches_brute_force_verification():
    rng, texts = random.Random(6), []
    for seed in range(400):
        words = [
            word if rng.random() > 0.03 else "edited"
            for word in rng.choice(TEMPLATES).text.split()
        ]
        texts.append(
            f"{generate_text(rng.randint(0, 30), seed)} {' '.join(words)} {generate_text(rng.randint(0, 30), -seed)}"
        )
    normalized = NormalizedTexts(pa.array(texts))
    expected = [
        TEMPLATE_INDEX.verify(normalized.string(row_index), range(len(TEMPLATES)))
        for row_index in range(len(texts))
    ]
    assert [
        [tuple(notice.values()) for notice in notices] for notices in scan(*texts)
    ] == expected
    assert any(0.8 <= notice[2] < 1 for notices in expected for notice in notices)


def test_ignores_partial_and_split_notices():
    words = LONGEST_TEMPLATE_BY_LICENSE["MIT"].split()
    assert scan(
        " ".join(words[:40]),
        f"{' '.join(words[:33])} {generate_text(500, 1)} {' '.join(words[33:])}",
    ) == [[], []]
    assert scan("all rights", "reserved", "") == [[], [], []]


def test_most_restrictive_grant_determines_license_use(spark):
    both_gpl_versions = f"{LONGEST_TEMPLATE_BY_LICENSE['GPL-2.0']} {LONGEST_TEMPLATE_BY_LICENSE['GPL-3.0']}"
    cases = {
        f"All rights reserved\n{LONGEST_TEMPLATE_BY_LICENSE['BSD-3-Clause']}": (
            ["All-Rights-Reserved", "BSD-3-Clause"],
            "permissive",
        ),
        f"{both_gpl_versions} “under the MIT license”": (
            ["GPL-2.0", "GPL-3.0", "MIT"],
            "copyleft",
        ),
        f"{generate_text(200_000, 1)} CC BY-NC 4.0": (
            ["CC-BY-NC-4.0"],
            "noncommercial",
        ),
        "All rights reserved. " * 3: (["All-Rights-Reserved"], "reserved"),
        "": ([], "unknown"),
        None: ([], "unknown"),
    }
    results = collect_sorted_by_doc_id(
        licenses.scan_licenses(documents(spark, list(cases)))
    )
    actual = [
        ([notice["license"] for notice in row["notices"]], row["license_use"])
        for row in results
    ]
    assert actual == list(cases.values())


def test_rejects_templates_too_short_to_index():
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses.TemplateIndex([LicenseTemplate("X", "permissive", "two words")])


def test_query_matches_reference_on_sample_data(
    spark, larger_sample_dir, sample_documents
):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "gnu general public license version 3",
        "MIT": "under the mit license",
    }
    licenses_by_id = {
        row["doc_id"]: row["licenses"]
        for row in collect_sorted_by_doc_id(
            queries.license_notices(spark, larger_sample_dir)
        )
    }
    for document in sample_documents:
        normalized_text = " ".join(re.findall(r"[^\W_]+", document["text"].lower()))
        expected = [
            name
            for name, phrase in phrases.items()
            if f" {phrase} " in f" {normalized_text} "
        ]
        assert licenses_by_id[document["doc_id"]] == ",".join(expected)
    assert any(licenses_by_id.values())
