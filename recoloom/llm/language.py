"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier over hashed
character n-grams. Loss-weighted decoding selects the language with the lowest loss, weighting each bit
by its accuracy for that language (Escalera, Pujol and Radeva, 2010). The large Hamming distance between
codewords makes decoding robust to a few bit errors.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from recoloom.llm.batches import SPACE, NormalizedTexts, map_text_batches
from recoloom.llm.corpus import sanitize_text, with_struct_fields
from recoloom.llm.learning import (
    FEATURES_SCHEMA,
    CsrMatrix,
    run_adagrad,
    sample_minibatches,
    sigmoid,
)
from recoloom.operators.arrays import ship_module_with_tasks
from recoloom.operators.joins import join_dimension

ship_module_with_tasks(__name__)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 14
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_CODE_BITS = 63
# A prediction is ambiguous if the gap between the top two scores is below this threshold.
MIN_MARGIN = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. About ``examples_per_language`` are sampled by hash, capped at ``max_examples`` in total."""

    examples_per_language: int = 1000
    max_examples: int = 20_000
    steps: int = 400
    batch_size: int = 64
    rate: float = 1.0
    seed: int = 0


def generate_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Return a -1/+1 codeword per language, using an exhaustive code for few languages and the best random code otherwise."""
    if (num_splits := 2 ** max(num_languages - 1, 0) - 1) <= MAX_CODE_BITS:
        return (
            2 * (np.arange(1, num_splits + 1) >> np.arange(num_languages)[:, None] & 1)
            - 1
        )
    codes = np.random.default_rng(seed).choice(
        [-1, 1], (20, num_languages, MAX_CODE_BITS)
    )
    return min(
        codes,
        key=lambda code: max(
            (code[:row] @ code[row]).max() for row in range(1, num_languages)
        ),
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of relative hashed n-gram frequencies. Double spaces are skipped so n-grams never cross texts."""
    normalized = NormalizedTexts(texts)
    bucket_offsets = np.repeat(
        np.arange(len(texts)) << BUCKET_BITS, np.diff(normalized.bounds)
    )
    is_double_space = (normalized.codes[:-1] == SPACE) & (normalized.codes[1:] == SPACE)
    hashes = np.zeros(len(normalized.codes) + 1, np.uint32)
    has_double_space = np.zeros(len(normalized.codes), bool)
    buckets = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + normalized.codes[offset:]) * HASH_MULTIPLIER
        if offset:
            has_double_space = has_double_space[:-1] | is_double_space[offset - 1 :]
        is_valid = ~has_double_space if offset else normalized.codes != SPACE
        buckets.append(
            (bucket_offsets[: len(hashes)] + (hashes >> np.uint32(32 - BUCKET_BITS)))[
                is_valid
            ]
        )
    counts = np.bincount(
        np.concatenate(buckets), minlength=len(texts) << BUCKET_BITS
    ).reshape(len(texts), -1)
    return np.sqrt(
        np.float32(counts) / np.float32(counts.sum(axis=1, keepdims=True).clip(1))
    )


def _extract_sparse_features(texts: pa.Array) -> pa.StructArray:
    features = _extract_features(texts)
    rows, columns = np.nonzero(features)
    return CsrMatrix.from_entries(
        rows, columns, features[rows, columns], features.shape
    ).to_arrow()


class LanguageModel(NamedTuple):
    """ECOC model with a name, codeword and bit loss weights per language, and a column of classifier weights per bit."""

    languages: list[str]
    codes: np.ndarray
    bit_shares: np.ndarray
    weights: np.ndarray

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert per-bit logits to language scores that sum to 1. The nearest codeword scores highest."""
        losses = sum(
            np.logaddexp(0, -bit * logits) @ (self.bit_shares * (self.codes == bit)).T
            for bit in (-1, 1)
        )
        # Codewords differ in about half their bits, so twice the loss difference is the mean log odds of those bits.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        scores = np.zeros((len(texts), len(self.languages) + 2))
        rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages:
            scores[rows_with_letters, 2:] = self.decode(
                _extract_features(texts)[rows_with_letters].astype(np.float64)
                @ self.weights
            )
        second_best, best = np.sort(scores)[:, -2:].T
        predictions = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        fields = {
            "lang_pred": predictions,
            "lang_score": best.round(9),
            "ambiguous": best - second_best < MIN_MARGIN,
        }
        return pa.record_batch(fields).to_struct_array()


def _sample_examples(
    docs: DataFrame, config: TrainingConfig, doc_id: str, text: str, lang: str
) -> pa.Table:
    """Collect ``lang`` and ``features`` for a bounded sample. Sampling by ID means only the sampled texts are shuffled."""
    sample_hash = xxhash64(doc_id, lit(config.seed)).alias("draw")
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), sample_hash, col(text).alias("text")
    )
    candidates = labelled.select("lang", "draw").dropna().distinct()
    # Estimate each document's rank within its language from its hash to avoid a sort.
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    eligible = join_dimension(
        candidates, candidates.groupBy("lang").count(), "lang"
    ).filter(expected_rank <= config.examples_per_language)
    sampled_keys = eligible.orderBy(expected_rank, "draw", "lang").limit(
        config.max_examples
    )
    sample = labelled.join(
        broadcast(sampled_keys), ["lang", "draw"], "left_semi"
    ).filter(sanitize_text("text").rlike(r"\p{L}"))
    texts = (
        sample.groupBy("lang", "draw")
        .agg(F.min("text").alias("text"))
        .drop("draw")
        .distinct()
    )
    features = map_text_batches(
        _extract_sparse_features, FEATURES_SCHEMA, "text"
    ).alias("features")
    return (
        texts.select(xxhash64("lang", "text").alias("order"), "lang", features)
        .toArrow()
        .sort_by("order")
    )


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train on labelled documents that contain at least one letter, weighting all languages equally.

    Examples are deduplicated. For rows with the same language and ID (including null), the minimum text is used.
    A model trained on one language can only predict that language. With none, every text is undetermined.
    """
    examples = _sample_examples(docs, config, doc_id, text, lang)
    features = CsrMatrix.from_arrow(examples["features"], 2**BUCKET_BITS)
    languages, labels, class_counts = np.unique(
        examples["lang"].to_numpy(), return_inverse=True, return_counts=True
    )
    codes = generate_codewords(len(languages), config.seed)
    weights = np.zeros((features.width, codes.shape[1]), np.float32)

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        x = features.dense(batch)
        return [x.T @ (sigmoid(x @ weights) - (codes[labels[batch]] > 0)) / len(batch)]

    correct_counts = np.ones(codes.shape)
    if codes.size:
        batches = sample_minibatches(
            1 / class_counts[labels], config.batch_size, config.steps, config.seed
        )
        run_adagrad([weights], compute_gradients, batches, [config.rate])
        for batch in np.array_split(
            np.arange(len(labels)), len(labels) // config.batch_size + 1
        ):
            np.add.at(
                correct_counts,
                labels[batch],
                features.dense(batch) @ weights * codes[labels[batch]] > 0,
            )
    return LanguageModel(
        languages.tolist(),
        codes,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and an ``ambiguous`` flag, using the full text as the only input.

    Texts that are null or have no letters get ``und`` with score 0 and are marked ambiguous. Ties are
    broken by language name. Identical texts get identical results, and no shuffle is required.
    Existing columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    return with_struct_fields(
        docs,
        map_text_batches(
            model.predict,
            "lang_pred string, lang_score double, ambiguous boolean",
            text,
        ),
    )
