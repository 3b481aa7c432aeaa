"""Detect license notices using MinHash LSH over overlapping windows, verified by exact containment.

A full document has very low similarity to a notice, so texts and templates are compared in
small windows. Any shared shingle is fully contained in one window on each side, which gives a lower
bound on the Jaccard similarity of those windows. The LSH banding is derived from that bound to
achieve the target collision probability.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, coalesce, lit, try_element_at

from recoloom.llm.batches import (
    HASH_MULTIPLIER,
    NormalizedTexts,
    map_text_batches,
    mix_hash64,
)
from recoloom.llm.license_templates import TEMPLATES, USE_CATEGORIES, LicenseTemplate
from recoloom.operators.arrays import (
    lengths_to_offsets,
    concat_ranges,
    ship_module_with_tasks,
)
from recoloom.operators.lineage import with_column_once

ship_module_with_tasks(__name__)

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_RATE = 1e-4
# Each window contains four consecutive word trigrams, with a stride of two trigrams.
GRAM_WORDS = 3
WINDOW_GRAMS = 4
# Use as many rows per band as fit within this signature length.
SIGNATURE_BUDGET = 48
PREFILTER_BITS = 18

NOTICES_SCHEMA = "array<struct<license: string, use: string, containment: double, start: int, end: int>>"
ARROW_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "use": pa.string(),
        "containment": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


class LshBanding(NamedTuple):
    """LSH parameters: the number of bands and the number of MinHash values (rows) per band."""

    bands: int
    rows: int

    @classmethod
    def reaching(cls, similarity: float, miss_rate: float):
        """Return the most selective banding with a false negative rate of at most ``miss_rate`` at this Jaccard similarity."""
        options = [
            cls(ceil(log(miss_rate) / log(1 - similarity**rows)), rows)
            for rows in (3, 2, 1)
        ]
        return next(
            (
                option
                for option in options
                if option.bands * option.rows <= SIGNATURE_BUDGET
            ),
            options[-1],
        )

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the bucket keys of all windows, one band at a time."""
        for band in signatures[: self.bands * self.rows].reshape(
            self.bands, self.rows, signatures.shape[1]
        ):
            key = np.uint32(0)
            for row in band:
                key = (key + row) * np.uint32(HASH_MULTIPLIER % 2**32)
            yield key


def _shingles(words: Sequence[str], width: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(width)))


def similarity_lower_bound(words: Sequence[str]) -> float:
    """Return a lower bound on the best window similarity between a template and any text that shares a shingle with it."""
    shingles = _shingles(words, min(SHINGLE_WORDS, len(words)))
    min_overlap = min(len(set(_shingles(shingle, GRAM_WORDS))) for shingle in shingles)
    return min_overlap / (
        WINDOW_GRAMS + min(WINDOW_GRAMS, len(words) - GRAM_WORDS + 1) - min_overlap
    )


def _window_signatures(
    normalized: NormalizedTexts, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MinHash signature matrix (hash functions x windows) and each window's text index (-1 if it crosses texts)."""
    starts, ends, word_text_ids = normalized.words()
    ngram_hashes = word_hashes = normalized.hashes(starts, ends)
    for offset in range(1, GRAM_WORDS):
        ngram_hashes = mix_hash64(ngram_hashes[:-1]) + word_hashes[offset:]

    # Group each text's n-grams into pairs, padding with the last n-gram to get at least two pairs.
    word_counts = np.bincount(word_text_ids, minlength=len(normalized.bounds) - 1)
    first = lengths_to_offsets(word_counts)[:-1]
    last = lengths_to_offsets(word_counts)[1:] - GRAM_WORDS
    pair_counts = np.where(last >= first, np.maximum((last - first) // 2 + 1, 2), 0)
    text_ids = np.repeat(np.arange(len(word_counts)), pair_counts)
    pair_starts = first[text_ids] + 2 * concat_ranges(0, pair_counts)
    left, right = (
        ngram_hashes[np.minimum(pair_starts + offset, last[text_ids])].astype(np.uint32)
        for offset in (0, 1)
    )

    signatures = np.empty((len(multipliers), max(len(text_ids) - 1, 0)), np.uint32)
    for row, multiplier in zip(signatures, multipliers):
        pair_minima = np.minimum(left * multiplier, right * multiplier)
        np.minimum(pair_minima[:-1], pair_minima[1:], out=row)
    return signatures, np.where(text_ids[:-1] == text_ids[1:], text_ids[:-1], -1)


def _best_passage(
    occurrences: Sequence[tuple[int, tuple]], template_shingles: frozenset
) -> tuple[int, set[int]]:
    """Return the distinct match count and word positions of the best passage of up to twice the template's shingle count."""
    hits = [
        (position, shingle)
        for position, shingle in occurrences
        if shingle in template_shingles
    ]
    window_counts, left, best_count, best_slice = Counter(), 0, 0, slice(0)
    for right, (position, shingle) in enumerate(hits):
        window_counts[shingle] += 1
        while window_counts[leftmost := hits[left][1]] > 1 or position - hits[left][
            0
        ] >= 2 * len(template_shingles):
            window_counts[leftmost] -= 1
            if not window_counts[leftmost]:
                del window_counts[leftmost]
            left += 1
        if len(window_counts) > best_count:
            best_count, best_slice = len(window_counts), slice(left, right + 1)
    return best_count, {
        position + offset
        for position, shingle in hits[best_slice]
        for offset in range(len(shingle))
    }


class TemplateIndex:
    """Index of template band keys and shingles. It is shipped with every task, so its size must not depend on the corpus."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_containment: float = MIN_CONTAINMENT,
        miss_rate: float = MISS_RATE,
        seed: int = 0,
    ):
        normalized = NormalizedTexts(
            pa.array([template.text for template in templates])
        )
        tokenized = [
            normalized.string(template_id).split()
            for template_id in range(len(templates))
        ]
        if min(map(len, tokenized), default=0) < GRAM_WORDS:
            raise ValueError(
                f"there must be templates, each of at least {GRAM_WORDS} words"
            )
        self.min_containment = min_containment
        self.names = [(template.license, template.use) for template in templates]
        self.shingles = [
            frozenset(_shingles(words, min(SHINGLE_WORDS, len(words))))
            for words in tokenized
        ]
        self.bandings = [
            LshBanding.reaching(similarity_lower_bound(words), miss_rate)
            for words in tokenized
        ]

        num_hashes = max(banding.bands * banding.rows for banding in self.bandings)
        self.multipliers = np.random.default_rng(seed).integers(
            2**32, size=num_hashes, dtype=np.uint32
        ) | np.uint32(1)
        signatures, template_ids = _window_signatures(normalized, self.multipliers)
        self.buckets = {}
        for banding in set(self.bandings):
            uses_banding = np.isin(
                template_ids,
                [
                    i
                    for i, template_banding in enumerate(self.bandings)
                    if template_banding == banding
                ],
            )
            band_keys = banding.keys(signatures[:, uses_banding])
            self.buckets[banding] = [
                (np.sort(keys), template_ids[uses_banding][np.argsort(keys)])
                for keys in band_keys
            ]

    def retrieve(self, normalized: NormalizedTexts) -> dict[int, set[int]]:
        """Map each text index to the templates it shares an LSH bucket with, omitting texts with no candidates."""
        signatures, text_ids = _window_signatures(normalized, self.multipliers)
        candidates = defaultdict(set)
        prefilter = np.zeros(2**PREFILTER_BITS, bool)
        shift = np.uint32(32 - PREFILTER_BITS)
        for banding, buckets in self.buckets.items():
            for keys, (template_keys, template_ids) in zip(
                banding.keys(signatures), buckets
            ):
                prefilter[template_keys >> shift] = True
                windows = np.flatnonzero(prefilter.take(keys >> shift))
                prefilter[template_keys >> shift] = False
                low, high = (
                    np.searchsorted(template_keys, keys[windows], side)
                    for side in ("left", "right")
                )
                for hit in np.flatnonzero((high > low) & (text_ids[windows] >= 0)):
                    candidates[text_ids[windows[hit]]].update(
                        template_ids[low[hit] : high[hit]].tolist()
                    )
        return candidates

    def verify(self, text: str, candidates: Sequence[int]) -> list[tuple]:
        """Return the verified notices in a normalized text, sorted by position. Skip those fully covered by better matches."""
        words, matches = text.split(), []
        candidate_shingles = frozenset().union(
            *(self.shingles[template_id] for template_id in candidates)
        )
        shingles_by_width = (
            enumerate(_shingles(words, width))
            for width in set(map(len, candidate_shingles))
        )
        occurrences = [
            (position, shingle)
            for shingles in shingles_by_width
            for position, shingle in shingles
            if shingle in candidate_shingles
        ]
        for template_id in sorted(candidates):
            template_shingles = self.shingles[template_id]
            num_matched, positions = _best_passage(occurrences, template_shingles)
            if (
                num_matched
                and num_matched / len(template_shingles) >= self.min_containment
            ):
                matches.append(
                    (
                        len(template_shingles) - 2 * num_matched,
                        template_id,
                        num_matched / len(template_shingles),
                        positions,
                    )
                )
        spans = [word.span() for word in re.finditer(r"\S+", text)] if matches else []
        notices, covered = [], set()
        for _, template_id, containment, positions in sorted(matches):
            if not positions <= covered:
                covered |= positions
                notices.append(
                    (
                        *self.names[template_id],
                        containment,
                        spans[min(positions)][0],
                        spans[max(positions)][1],
                    )
                )
        return sorted(notices, key=lambda notice: notice[3:])

    def scan(self, texts: pa.Array) -> pa.ListArray:
        normalized = NormalizedTexts(texts)
        notices = [[]] * len(texts)
        for row, candidates in self.retrieve(normalized).items():
            notices[row] = self.verify(normalized.string(row), candidates)
        return pa.array(notices, pa.list_(ARROW_NOTICE_TYPE))


def scan_licenses(
    docs: DataFrame, index: TemplateIndex | None = None, text: str = "text"
) -> DataFrame:
    """Add the detected license ``notices``, with code point offsets, and the resulting ``license_use`` category.

    By default, a notice is a passage containing at least 80% of a template's five-word shingles, ignoring case
    and punctuation. Shorter templates count as one shingle. The false negative rate is at most 1 in 10,000.
    Each template is reported once, at its earliest best match. The most restrictive grant determines
    ``license_use``. With no grant, it is ``reserved`` if the text reserves all rights and ``unknown`` otherwise.

    Null and empty texts have no notices. Rows are scanned independently, without truncation or a shuffle.
    Existing columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    scanned = with_column_once(
        docs,
        "notices",
        map_text_batches((index or TemplateIndex()).scan, NOTICES_SCHEMA, text),
    )
    matched_uses = array_intersect(lit(list(USE_CATEGORIES)), "notices.use")
    return scanned.withColumn(
        "license_use", coalesce(try_element_at(matched_uses, lit(-1)), lit("unknown"))
    )
