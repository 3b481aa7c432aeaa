import hashlib
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from recoloom.llm import bpe, queries
from tests.llm import plain
from tests.llm.corpora import documents, collect_sorted_by_doc_id

TEXT_FRAGMENTS = [
    *"aah!.'1 \n\x00\x1c\x85\xa0 İΣßǅé̸中😀½",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )


def assert_matches_reference_tokenizer(tokenizer, reference_tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_matches_reference_on_edge_case_texts(tokenizer, library, texts):
    assert_matches_reference_tokenizer(tokenizer, library, texts)


def test_matches_reference_on_long_words_and_tied_merges(tokenizer, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(letters, k=50_000))
        for letters in ("ah", "!?.", "etaoinshr", "中文的", "😀😂")
    ]
    texts += [
        "".join(letter * rng.randint(1, 150) for letter in rng.choices("aohe", k=500)),
        "a" * 200_001,
    ]
    assert_matches_reference_tokenizer(
        tokenizer, library, texts + ["o" * length for length in range(1, 140)]
    )


def test_columns_round_trip_with_nulls_and_unknown_ids(spark, tokenizer):
    encoded_df = bpe.encode(
        documents(spark, ["Hello,  World", None, "", "<|endoftext|>"]), tokenizer
    )
    decoded = [
        row["decoded"]
        for row in collect_sorted_by_doc_id(bpe.decode(encoded_df, tokenizer))
    ]
    assert decoded == ["hello</w> ,</w> world</w>", "", "", "<|endoftext|>"]
    invalid_ids_df = spark.createDataFrame(
        [(0, None), (1, [0, 10**6, None, -1, 1])], "doc_id long, token_ids array<int>"
    )
    assert [
        row["decoded"]
        for row in collect_sorted_by_doc_id(bpe.decode(invalid_ids_df, tokenizer))
    ] == [None, '! "']


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="later merge"):
        bpe.MergeTable(np.array([[2, 1, 3], [0, 1, 2]]), longest_token=3)


def test_query_matches_reference_on_sample_data(
    spark, library, larger_sample_dir, sample_documents
):
    rows_by_id = {
        row.pop("doc_id"): row
        for row in collect_sorted_by_doc_id(
            queries.bpe_round_trip(spark, larger_sample_dir)
        )
    }
    for document in sample_documents:
        ids = library.encode(document["text"], add_special_tokens=False).ids
        assert rows_by_id[document["doc_id"]] == {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": plain.sha256(
                library.decode(ids, skip_special_tokens=False)
            ),
        }
