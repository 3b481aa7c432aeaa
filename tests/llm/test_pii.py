"""All addresses and numbers here are made up for the tests."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recoloom.llm import pii, queries
from tests.llm import plain
from tests.llm.corpora import documents, collect_sorted_by_doc_id

SCANNER = pii.PiiScanner()
SHAPED_KINDS = {parser.kind for parser in pii.FORMAT_PARSERS}
TEXT_FRAGMENTS = [
    *"@.+-( )a_é😀\n0159",
    "255",
    "256",
    "1.2",
    "x.y",
    "4111",
    "4111111111111111",
    "+49",
    "tel:",
    "٣",
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_anchor_expansion_matches_full_text_scan(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in SHAPED_KINDS
    ] == plain.personal_data(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("1.2.3.4.5.6.7.8", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        ("999.1.2.3.4", []),
        ("4111 1111-1111 1111, 4111111111111112", [("card", "4111 1111-1111 1111")]),
        ("7 4111111111111111", []),
        ("+1 (555) 010-0199.", [("phone", "+1 (555) 010-0199")]),
        (
            "write to jo [at] mail [dot] test today",
            [("spelled_email", "jo [at] mail [dot] test")],
        ),
        ("thanks @jo_doe!", [("handle", "@jo_doe")]),
        ("ftp://jo:pw@host/file", [("url_login", "jo:pw")]),
        ("from 2001:db8::1 at 2024:10:30", [("ipv6", "2001:db8::1")]),
        ("at 12 Old Mill Road, upstairs", [("street_address", "12 Old Mill Road")]),
        ("in der Teststraße 5a", [("street_address", "Teststraße 5a")]),
        ("Tel.: (030) 555 0100", [("local_phone", "(030) 555 0100")]),
        (
            "IBAN GB82 WEST 1234 5698 7654 32, IBAN GB82WEST12345698765433",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        (
            "Social Security number: 123-45-6789, SSN 000-45-6789",
            [("ssn", "123-45-6789")],
        ),
        (
            "Account no. 12345678; a hotel 123456789; on account of 3",
            [("account", "12345678")],
        ),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in SCANNER.spans(text)
    ] == expected


def test_detects_pii_after_long_runs_of_anchor_characters():
    text = " ".join(
        [
            "9" * 100_000 + ".1.1.1",
            "@" * 100_000,
            "a" * 100_000 + "@",
            "+1" * 50_000,
            "jo@mail.test",
        ]
    )
    assert SCANNER.spans(text) == [("email", len(text) - 12, len(text))]


def test_spans_use_code_point_offsets_and_are_masked(spark):
    docs_df = documents(spark, ["😀 jo@1.2.3.4 é", None, "", "nothing"])
    expected_spans = [
        {"kind": "email", "start": 2, "end": 12},
        {"kind": "ip", "start": 5, "end": 12},
    ]
    assert [
        row["personal_data"]
        for row in collect_sorted_by_doc_id(pii.find_personal_data(docs_df))
    ] == [expected_spans, [], [], []]
    assert [
        row["text"] for row in collect_sorted_by_doc_id(pii.mask_personal_data(docs_df))
    ] == ["😀 [EMAIL] é", None, "", "nothing"]


def test_query_matches_reference_on_sample_data(
    spark, larger_sample_dir, sample_documents
):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_doc_id(
            queries.personal_data_spans(spark, larger_sample_dir)
        )
    }
    for document in sample_documents:
        row, expected_spans = rows_by_id[document["doc_id"]], plain.personal_data(
            document["text"]
        )
        assert (row["base_sha256"], row["spans"]) == (
            plain.sha256(plain.listed(expected_spans)),
            plain.listed(expected_spans),
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected_spans)
            for kind in SHAPED_KINDS
        )
    assert any(row["spans"] for row in rows_by_id.values())
