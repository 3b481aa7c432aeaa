"""Helpers for running NumPy and Arrow code over a text column in size-bounded chunks."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from recoloom.llm.corpus import sanitize_text
from recoloom.operators.arrays import lengths_to_offsets, ship_module_with_tasks

ship_module_with_tasks(__name__)

CHUNK_BYTES = 2**18
BYTES_PER_ROW = 512
SPACE = ord(" ")
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Covers the first two Unicode planes: letters, marks and numbers map to lowercase, everything else to a space.
CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else SPACE
        for char in map(chr, range(2**17))
    ],
    np.uint32,
)


def map_text_batches(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, in chunks of about ``chunk_bytes``.

    Texts are never split across chunks, and the kernel never receives nulls.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in filter(len, batches):
            chunk_ids = (
                lengths_to_offsets(pc.binary_length(texts).to_numpy() + BYTES_PER_ROW)[
                    :-1
                ]
                // chunk_bytes
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
            ):
                yield kernel(texts[start:end])

    return arrow_udf(apply_in_chunks, return_type)(sanitize_text(text_col))


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values so that the output bits appear independent."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(HASH_MULTIPLIER)
    return values ^ (values >> np.uint64(32))


class NormalizedTexts:
    """Texts packed into one code point array, with lowercased, space-separated words and spaces around each text."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        raw_codes = np.frombuffer(
            f" {'  '.join(strings)} ".encode("utf-32-le"), np.uint32
        )
        self.codes = np.where(
            raw_codes < len(CASE_FOLD_TABLE),
            CASE_FOLD_TABLE.take(raw_codes, mode="clip"),
            raw_codes,
        )
        self.bounds = lengths_to_offsets(
            np.array([len(string) + 2 for string in strings])
        )

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and text index of each word."""
        boundaries = np.flatnonzero(np.diff(self.codes != SPACE)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        word_counts = np.diff(np.searchsorted(starts, self.bounds))
        return starts, ends, np.repeat(np.arange(len(word_counts)), word_counts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a position-independent 64-bit polynomial hash of each span using prefix sums."""
        size = len(self.codes)
        powers = np.cumprod(np.full(size, HASH_MULTIPLIER, np.uint64))
        prefix_sums = np.cumsum(self.codes * powers)
        shift_to_origin = powers[size - starts] * np.uint64(
            pow(HASH_MULTIPLIER, -size, 2**64)
        )
        return mix_hash64(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * shift_to_origin
        )

    def string(self, index: int) -> str:
        """Return the normalized text at ``index``, preserving the original character offsets."""
        return (
            self.codes[self.bounds[index] + 1 : self.bounds[index + 1] - 1]
            .tobytes()
            .decode("utf-32-le")
        )
