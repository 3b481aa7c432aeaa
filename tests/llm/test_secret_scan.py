"""All credentials here are made up for the tests."""

import random

from recoloom.llm import queries, secret_scan
from tests.llm import plain
from tests.llm.corpora import documents, collect_sorted_by_doc_id, create_dataframe

HEX = "0123456789abcdef" * 2


def extract_secret_spans(row):
    return [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]


def vendor_token(fragment):
    return f"ghp_{fragment * 9}"


def test_spans_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "😀",
        "\n",
        "token=",
    ]
    fragments += ["AKIA", "ABCDEF", "abcdefg", HEX[:16]]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [
        None,
        "",
        HEX,
        HEX[1:],
        "token=token: abcdefghij",
        "AKIA" + "A" * 11,
        "AKIA" + "A" * 12,
    ]
    results = collect_sorted_by_doc_id(
        secret_scan.find_secrets(documents(spark, texts))
    )
    assert [extract_secret_spans(row) for row in results] == [
        plain.secrets(text) for text in texts
    ]


def test_owner_count_distinguishes_examples_from_live_credentials(spark, no_broadcasts):
    tutorial_text = f"password=tutorial99 {vendor_token('Ab3')}"
    leaked_text = f"password=ours-alone {vendor_token('Zy7')}"
    rows = [(n, tutorial_text, "en", f"owner{n % 3}") for n in range(5)] + [
        (n, leaked_text, "en", None) for n in range(5, 25)
    ]
    docs_df = create_dataframe(
        spark,
        "documents",
        [*rows, rows[-1], (25, "api_key: YOUR_KEY_HERE", "en", "owner0")],
    )
    results = collect_sorted_by_doc_id(secret_scan.find_secrets(docs_df))
    verdicts = [
        [
            (s["kind"], s["verdict"], s["n_owners"], s["n_repositories"])
            for s in row["secrets"]
        ]
        for row in results
    ]
    assert verdicts[:5] == [[("assign", "example", 3, 5)]] * 5
    assert (
        verdicts[5:-1]
        == [[("assign", "live", 1, 20), ("vendor_token", "live", 1, 20)]] * 21
    )
    assert verdicts[-1] == [("assign", "placeholder", 1, 1)]
    redacted_texts = [
        row["text"]
        for row in collect_sorted_by_doc_id(secret_scan.redact_secrets(docs_df))
    ]
    assert redacted_texts == [tutorial_text] * 5 + ["[SECRET] [SECRET]"] * 21 + [
        "api_key: YOUR_KEY_HERE"
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    private_key = (
        "-----BEGIN TEST PRIVATE KEY-----\n"
        + "bWFkZSB1cA\n" * 8
        + "-----END TEST PRIVATE KEY-----"
    )
    cases = {
        f'😀 token = "{HEX}" é {HEX}': '😀 [SECRET]" é [SECRET]',
        f"{HEX}AKIA{'Q7' * 8}.": "[SECRET].",
        f"a {private_key} b": "a [SECRET] b",
        f"Bearer {'q1' * 12}, db://jo:made-up@host": "[SECRET], db[SECRET]host",
        f"eyJ{'h1' * 5}.eyJ{'p2' * 5}.{'s3' * 9}": "[SECRET]",
        f"é {HEX}\n" * 20_000: "é [SECRET]\n" * 20_000,
        "plain": "plain",
        "": "",
        None: None,
    }
    redacted = collect_sorted_by_doc_id(
        secret_scan.redact_secrets(documents(spark, list(cases)))
    )
    assert [row["text"] for row in redacted] == list(cases.values())


def test_query_matches_reference_on_sample_data(
    spark, larger_sample_dir, sample_documents
):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_doc_id(
            queries.secret_spans(spark, larger_sample_dir)
        )
    }
    for document in sample_documents:
        row, expected_spans = rows_by_id[document["doc_id"]], plain.secrets(
            document["text"]
        )
        assert (row["base_sha256"], row["spans"]) == (
            plain.sha256(plain.listed(expected_spans)),
            plain.listed(expected_spans),
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected_spans)
            for kind in ("assign", "access", "hex")
        )
    assert any(row["n_live"] for row in rows_by_id.values())
