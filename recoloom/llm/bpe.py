"""Byte-pair encoding and decoding using vectorized NumPy merge rounds.

The symbols of all distinct words in a batch of texts are stored in one flat array. Each round merges
the lowest-ranked pair of every word at once, looking up ranks by binary search over the sorted keys
of the mergeable pairs. Texts are encoded independently, so no shuffle is needed.
"""

import hashlib
import json
import os
import unicodedata
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from recoloom.llm.batches import map_text_batches
from recoloom.llm.corpus import with_struct_fields
from recoloom.operators.arrays import (
    lengths_to_offsets,
    concat_ranges,
    ship_module_with_tasks,
)

ship_module_with_tasks(__name__)

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Each distinct word is encoded once per chunk, so larger chunks reduce repeated work.
CHUNK_BYTES = 2**22
# Number of words merged per batch, sized so that the arrays fit in the CPU cache.
WORDS_PER_BATCH = 2**14
NO_MERGE = np.iinfo(np.int32).max

NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _byte_alphabet() -> list[str]:
    """Return the vocabulary symbol for each byte.

    Printable Latin-1 characters other than space map to themselves; the rest get sequential code points from U+0100.
    """
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and chr(byte) != " " else next(substitutes)
        for byte in range(256)
    ]


class MergeTable:
    """BPE merge rules, built from rows of (left id, right id, merged id) with the highest priority first."""

    def __init__(self, table: np.ndarray, longest_token: int):
        left, right, self.results = table.astype(np.int32).T.copy()
        self.reach = longest_token
        self.width = np.int64(table.max() + 1)
        keys = left * self.width + right
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.key_ranks = np.append(order, NO_MERGE)

        producer_ranks = np.full(self.width, -1)
        np.maximum.at(producer_ranks, self.results, np.arange(len(table)))
        if (
            np.maximum(producer_ranks[left], producer_ranks[right])
            >= np.arange(len(table))
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = symbols[positions] * self.width + symbols.take(
            positions + 1, mode="clip"
        )
        key_idx = np.searchsorted(self.keys, keys)
        return np.where(
            self.keys[key_idx] == keys, self.key_ranks[key_idx], NO_MERGE
        ).astype(np.int32)

    def _due(
        self, ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the start indices of the pairs to merge in this round.

        A merge can only be preempted by a lower-ranked one within the maximum token length. Long words are
        therefore split into blocks of that length, and each block merges its lowest-ranked pair unless an
        adjacent block has a lower rank.
        """
        block_counts = -(-lengths // self.reach)
        block_starts = np.repeat(starts, block_counts) + self.reach * (
            block_idx := concat_ranges(0, block_counts)
        )
        block_min_ranks = np.minimum.reduceat(ranks, block_starts)
        min_ranks = np.minimum(block_min_ranks, NO_MERGE - 1)
        non_first_blocks = np.flatnonzero(block_idx)
        min_ranks[non_first_blocks] = np.minimum(
            min_ranks[non_first_blocks], block_min_ranks[non_first_blocks - 1]
        )
        min_ranks[non_first_blocks - 1] = np.minimum(
            min_ranks[non_first_blocks - 1], block_min_ranks[non_first_blocks]
        )
        candidate_idx = np.flatnonzero(
            ranks == np.repeat(min_ranks, np.diff(block_starts, append=len(ranks)))
        )

        # In a run of identical symbols, merge every other pair, counting from the start of the run.
        # Defer these merges until the run's first pair is a candidate.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(candidate_idx, prepend=-2) > 1, candidate_idx, 0)
        )
        return candidate_idx[
            ((candidate_idx - run_starts) % 2 == 0)
            & (ranks[run_starts - 1] != ranks[run_starts])
        ]

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge the symbols of non-empty words and return the token id starting at each position, or -1 if none."""
        tokens = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        symbols, ranks = symbols.copy(), self._ranks(symbols, positions)
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_MERGE
            merge_idx = self._due(ranks, offsets[:-1], lengths)
            merge_counts = np.diff(np.searchsorted(merge_idx, offsets))
            active_mask = np.repeat(merge_counts > 0, lengths)
            finished_idx = np.flatnonzero(~active_mask)
            tokens[positions[finished_idx]] = symbols[finished_idx]

            symbols[merge_idx], ranks[merge_idx], active_mask[merge_idx + 1] = (
                self.results[ranks[merge_idx]],
                -1,
                False,
            )
            active_idx = np.flatnonzero(active_mask)
            symbols = symbols[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]
            lengths = (lengths - merge_counts)[merge_counts > 0]
            new_symbol_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate(
                [new_symbol_idx, new_symbol_idx[new_symbol_idx > 0] - 1]
            )
            ranks[stale_idx] = self._ranks(symbols, stale_idx)
        return tokens


class Tokenizer:
    """A lowercasing byte-level BPE tokenizer with an end-of-word suffix, loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str | None = None):
        """Load the vocabulary from ``path``, or the default vocabulary from ``$TOKENIZER_DIR`` if omitted."""
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _check_supported(config)
        vocab = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self.inner_ids = np.array(
            [vocab[symbol] for symbol in _byte_alphabet()], np.int32
        )
        self.final_ids = np.array(
            [vocab[symbol + word_suffix] for symbol in _byte_alphabet()], np.int32
        )
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in config["model"]["merges"]
        ]
        self.merges = MergeTable(
            np.array(merge_rules),
            max(len(token.removesuffix(word_suffix)) for token in vocab),
        )
        self.word = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        self.special_token = regex.compile(
            r"(\L<tokens>)", tokens=list(self.special) or [" "]
        )

    def _plain_words(self, text: str) -> list[str]:
        # The vocabulary's normalizer lowercases each character independently, so it never produces a final sigma.
        return self.word.findall(
            unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        )

    def _words(self, text: str) -> list[str]:
        if not any(map(text.__contains__, self.special)):
            return self._plain_words(text)
        parts = self.special_token.split(text)
        return [
            word
            for part in parts
            for word in ([part] if part in self.special else self._plain_words(part))
        ]

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        word_array = pa.array(words, pa.string())
        lengths = pc.binary_length(word_array).to_numpy()
        offsets = lengths_to_offsets(lengths)
        raw_bytes = np.frombuffer("".join(words).encode(), np.uint8)
        symbols = self.inner_ids[raw_bytes]
        symbols[offsets[1:] - 1] = self.final_ids[raw_bytes[offsets[1:] - 1]]
        tokens = self.merges.apply(symbols, lengths)
        for content, token_id in self.special.items():
            word_idx = np.flatnonzero(pc.equal(word_array, content))
            tokens[concat_ranges(offsets[word_idx], lengths[word_idx])] = -1
            tokens[offsets[word_idx]] = token_id
        return pa.ListArray.from_arrays(
            lengths_to_offsets(tokens >= 0)[offsets], tokens[tokens >= 0]
        )

    def _encode_unspaced(self, segments: pa.Array) -> pa.ListArray:
        words = [self._words(segment) for segment in segments.to_pylist()]
        return _concat_lists(
            self._encode_words(list(chain.from_iterable(words))), list(map(len, words))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Special tokens in the text are recognized, but none are added."""
        segments = pc.ascii_split_whitespace(texts)
        dict_array = segments.flatten().dictionary_encode()
        batch_starts = range(0, len(dict_array.dictionary), WORDS_PER_BATCH)
        encoded = [
            self._encode_unspaced(dict_array.dictionary.slice(start, WORDS_PER_BATCH))
            for start in batch_starts
        ]
        return _concat_lists(
            pa.concat_arrays(encoded).take(dict_array.indices), segments.value_lengths()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Convert each list of ids to its raw vocabulary tokens, joined by spaces. Unknown and null ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0))
        if tokens.null_count:
            offsets = lengths_to_offsets(tokens.is_valid())[offsets]
            tokens = tokens.drop_null()
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), " "
        )


def _check_supported(config: dict) -> None:
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and config["model"].get("end_of_word_suffix")
        and not config["decoder"]
        and not any(config["model"].get(option) for option in UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE vocabularies with word ends are supported"
        )


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes, returning one list per group."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(group_sizes)), lists.values
    )


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column matching the ``tokenizers`` library's output with no special tokens added.

    Null, empty and blank texts have no tokens. There is no truncation, padding or word length limit,
    and ties between equally ranked pairs are broken leftmost first. Each row is encoded independently.
    An existing ``token_ids`` column is replaced and all others are preserved. Empty input returns an empty result.

    Results can differ only for characters so recent that the two libraries' Unicode tables disagree on them.
    """
    return docs.withColumn(
        "token_ids",
        map_text_batches(tokenizer.encode, "array<int>", text_col, CHUNK_BYTES),
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column using :meth:`Tokenizer.decode`. Null id lists decode to null."""
    return df.withColumn(
        "decoded", arrow_udf(lambda ids: tokenizer.decode(ids), "string")(token_ids_col)
    )


def _round_trip(
    tokenizer: Tokenizer, keep_ids: bool, texts: pa.Array
) -> pa.StructArray:
    ids = tokenizer.encode(texts)
    flat_ids = ids.values.to_numpy().astype("<u4")
    fields = {
        "n_tokens": ids.value_lengths().cast(pa.int64()),
        "ids_sha256": [
            hashlib.sha256(flat_ids[start:end]).hexdigest()
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        "decoded_sha256": [
            hashlib.sha256(text.as_buffer()).hexdigest()
            for text in tokenizer.decode(ids)
        ],
    }
    return pa.record_batch(
        fields | ({"token_ids": ids} if keep_ids else {})
    ).to_struct_array()


def encode_with_checksums(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text", keep_ids: bool = True
) -> DataFrame:
    """Encode and decode in one pass, adding checksums that a data loader can use to verify its copy.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers), ``decoded_sha256``
    and, if ``keep_ids`` is set, ``token_ids``. Edge cases are handled as in :func:`encode`.
    """
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (
        ", token_ids array<int>" if keep_ids else ""
    )
    return with_struct_fields(
        docs,
        map_text_batches(
            partial(_round_trip, tokenizer, keep_ids), schema, text_col, CHUNK_BYTES
        ),
    )
