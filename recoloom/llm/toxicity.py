"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Terms are a text's words and their stems. Each term has a linear weight and a latent vector, and each
pair of terms in a text contributes the dot product of their vectors. These interactions let the model
learn that an insult is more toxic alongside a mention of a group, which a linear model cannot express.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from recoloom.llm.batches import NormalizedTexts, to_list_array, map_text_batches
from recoloom.llm.corpus import sanitize_text
from recoloom.llm.learning import (
    FEATURES_SCHEMA,
    CsrMatrix,
    run_adagrad,
    sample_minibatches,
    sigmoid,
)
from recoloom.operators.arrays import ship_module_with_tasks
from recoloom.operators.lineage import materialize

ship_module_with_tasks(__name__)

STEM_LENGTHS = (4, 6)
TERM_BITS = 40
# Added to each text's word count so that very short texts don't get inflated term frequencies.
SMOOTHING_WORDS = 30


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are used, sampled by hash."""

    max_examples: int = 20_000
    max_terms: int = 1024
    # A term is selected if its G statistic against the label has p < 0.001, or if it is too frequent to overfit.
    min_evidence: float = 10.8
    frequent_examples: int = 1000
    factors: int = 8
    steps: int = 2000
    batch_size: int = 128
    weight_penalty: float = 1e-4
    factor_penalty: float = 3e-3
    seed: int = 0


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term hash and sqrt(count per 100 words) for each distinct term of each text."""
    normalized = NormalizedTexts(texts)
    starts, ends, text_indices = normalized.words()
    stem_indices = [np.flatnonzero(ends - starts > length) for length in STEM_LENGTHS]
    word_indices = np.concatenate([np.arange(len(starts)), *stem_indices])
    term_ends = np.concatenate(
        [
            ends,
            *(
                starts[indices] + length
                for indices, length in zip(stem_indices, STEM_LENGTHS)
            ),
        ]
    )
    hashes = (
        normalized.hashes(starts[word_indices], term_ends) >> np.uint64(64 - TERM_BITS)
    ).view(np.int64)
    packed_keys, counts = np.unique(
        text_indices[word_indices] << TERM_BITS | hashes, return_counts=True
    )
    rows, terms = np.divmod(packed_keys, 2**TERM_BITS)
    lengths = np.bincount(text_indices, minlength=len(texts)) + SMOOTHING_WORDS
    return rows, terms, np.sqrt(100 * counts / lengths[rows])


def _term_lists(texts: pa.Array) -> pa.ListArray:
    rows, terms, _ = _extract_terms(texts)
    return to_list_array(terms, rows, len(texts))


def _extract_features(vocabulary: np.ndarray, texts: pa.Array) -> CsrMatrix:
    rows, terms, values = _extract_terms(texts)
    columns = np.searchsorted(vocabulary, terms)
    in_vocab = np.append(vocabulary, -1)[columns] == terms
    return CsrMatrix.from_entries(
        rows[in_vocab],
        columns[in_vocab],
        values[in_vocab],
        (len(texts), len(vocabulary)),
    )


class ToxicityModel(NamedTuple):
    """A vocabulary of sorted term hashes and the corresponding factorization machine parameters."""

    vocabulary: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return log odds. Pairwise interactions take linear time, as the squared sum minus the sum of squares."""
        interactions = ((features @ self.vectors) ** 2).sum(axis=1) - features**2 @ (
            self.vectors**2
        ).sum(axis=1)
        return self.bias + features @ self.weights + interactions / 2

    def scores(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(self.vocabulary, texts).dense(
            np.arange(len(texts))
        )
        return pa.array(sigmoid(self.margins(features.astype(np.float64))))


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts with their ``label``."""
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched = doc_labels.join(
        docs.select(col(id_col).alias("doc_id")).distinct(), "doc_id", "left_semi"
    )
    sampled = matched.orderBy(xxhash64("doc_id", lit(config.seed))).limit(
        config.max_examples
    )
    texts = docs.select(
        col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    ).join(broadcast(sampled), "doc_id")
    deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return materialize(deduplicated.groupBy("text").agg(F.max("label").alias("label")))


def _build_vocabulary(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    occurrences = examples.select(
        "label",
        explode(map_text_batches(_term_lists, "array<long>", "text")).alias("term"),
    )
    counts = occurrences.groupBy("term").agg(
        count("*").alias("all"), F.sum("label").alias("toxic")
    )
    base_rate = examples.agg(avg("label")).scalar()

    def compute_g_component(observed: Column, rate: Column) -> Column:
        return when(
            observed > 0, 2 * observed * log(try_divide(observed, col("all") * rate))
        ).otherwise(0.0)

    g_statistic = compute_g_component(col("toxic"), base_rate) + compute_g_component(
        col("all") - col("toxic"), 1 - base_rate
    )
    candidates = counts.filter(
        (g_statistic >= config.min_evidence) | (col("all") >= config.frequent_examples)
    )
    top_terms = (
        candidates.orderBy(g_statistic.desc(), "term")
        .limit(config.max_terms)
        .select("term")
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _fit(
    vocabulary: np.ndarray,
    features: CsrMatrix,
    labels: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    prior = np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9))
    vectors = np.random.default_rng(config.seed).normal(
        0, 0.03, (len(vocabulary), config.factors)
    )
    model = ToxicityModel(
        vocabulary,
        np.float32([prior]),
        np.zeros(len(vocabulary), np.float32),
        np.float32(vectors),
    )

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        x = features.dense(batch)
        errors = np.float32(sigmoid(model.margins(x)) - labels[batch]) / len(batch)
        interaction_grad = (
            x.T @ (errors[:, None] * (x @ model.vectors))
            - (errors @ x**2)[:, None] * model.vectors
        )
        return [
            errors.sum(),
            errors @ x + config.weight_penalty * model.weights,
            interaction_grad + config.factor_penalty * model.vectors,
        ]

    if len(vocabulary):
        batches = sample_minibatches(
            np.ones(len(labels)), config.batch_size, config.steps, config.seed
        )
        run_adagrad(
            [model.bias, model.weights, model.vectors],
            compute_gradients,
            batches,
            rates=[1.0, 0.7, 0.05],
        )
    return model


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on the documents for which ``labels`` has a ``doc_id`` and a 0 or 1 in ``toxic``.

    Null ids and labels are dropped and texts are deduplicated. An id with several texts uses the smallest,
    and conflicting labels resolve to toxic. If no term is selected, the model scores every text at the
    base rate, which is 0.1 if there are no examples.
    """
    examples = _sample_examples(docs, labels, config, id_col, text_col)
    vocabulary = _build_vocabulary(examples, config)
    features = map_text_batches(
        lambda texts: _extract_features(vocabulary, texts).to_arrow(),
        FEATURES_SCHEMA,
        "text",
    )
    table = examples.select(
        xxhash64("text").alias("order"), "label", features.alias("features")
    ).toArrow()
    table = table.sort_by("order")
    matrix = CsrMatrix.from_arrow(table["features"], len(vocabulary))
    return _fit(vocabulary, matrix, table["label"].to_numpy(), config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic, using all of its words and no other features.

    Null and empty texts are scored as having no vocabulary terms, and identical texts get identical scores.
    No shuffle is needed. Any existing ``toxicity`` column is replaced, and empty input returns no rows.
    """
    return docs.withColumn(
        "toxicity", F.round(map_text_batches(model.scores, "double", text_col), 9)
    )
