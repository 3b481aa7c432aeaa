"""Collaborative filtering using a truncated singular value decomposition (SVD) of the user-product score matrix."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    forall,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    zeroifnull,
    zip_with,
)

from recoloom.functions.behavior import has_user_and_product_ids
from recoloom.functions.vectors import zero_vector
from recoloom.operators.joins import (
    prepare_dimension,
    broadcast_if_small,
    join_dimension,
)
from recoloom.operators.matrices import VectorTable, multiply
from recoloom.operators.ordered import row_numbers
from recoloom.operators.search import Cosine, DotProduct, Search, nearest, neighbours
from recoloom.operators.svd import Decomposition, truncated_svd
from recoloom.plans import lists
from recoloom.plans.features import PAIR_KEY
from recoloom.plans.quality import explode_entities

RANK = 50
SEED = 42
COLD_START_REASON = "popular_item_cold_start"

FOLD_IN_COLUMNS = (
    "user_id",
    "is_new",
    "refreshed",
    "known_products",
    "unknown_products",
    "factors",
)

# Factor vectors with a norm below this threshold are numerical noise.
FACTOR_COSINE = Cosine(min_length=1e-9)


@dataclass(frozen=True)
class FactorModel:
    """User and product factors as ``id`` and ``vector`` tables. Their dot product predicts the interaction score."""

    users: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, decomposition: Decomposition) -> "FactorModel":
        return cls(decomposition.rows, decomposition.columns)

    def factors(self) -> DataFrame:
        """Union the user and product factors into ``entity``, ``entity_id``, ``n_factors`` and ``factors``."""
        combined = self.users.select(lit("user"), "*").union(
            self.products.select(lit("product"), "*")
        )
        renamed = combined.toDF("entity", "entity_id", "factors")
        return renamed.select(
            "entity", "entity_id", size("factors").alias("n_factors"), "factors"
        )


def decompose(pairs: DataFrame, rank: int = RANK) -> Decomposition:
    """Compute the truncated SVD of a table of ``user_id``, ``product_id`` and ``interaction_score``."""
    return truncated_svd(
        pairs.select(*PAIR_KEY, "interaction_score").toDF("row", "column", "value"),
        rank,
        SEED,
    )


def fit(pairs: DataFrame, rank: int = RANK) -> FactorModel:
    """Fit a factor model using :func:`decompose`."""
    return FactorModel.of(decompose(pairs, rank))


def _product_counts(pairs: DataFrame, product_factors: DataFrame) -> DataFrame:
    """Count each user's products with and without factors. ``pairs`` must already be deduplicated."""
    known_products = prepare_dimension(
        product_factors.select(col("id").alias("product_id"), lit(True).alias("known"))
    )
    by_user = join_dimension(pairs, known_products, "product_id").groupBy("user_id")
    return by_user.agg(
        count("known").alias("known_products"),
        count_if(isnull("known")).alias("unknown_products"),
    )


def to_fold_in_state(model: FactorModel, train_pairs: DataFrame) -> DataFrame:
    """Convert a model's user factors and its ``train_pairs`` to the output schema of :func:`fold_in`."""
    users = model.users.toDF("user_id", "factors").join(
        _product_counts(train_pairs, model.products), "user_id", "left"
    )
    return (
        users.fillna(0)
        .withColumns({"is_new": lit(False), "refreshed": lit(False)})
        .select(*FOLD_IN_COLUMNS)
    )


def fold_in(
    scores: DataFrame, new_pairs: DataFrame, product_factors: VectorTable
) -> DataFrame:
    """Compute per-user factor deltas from new ``scores`` and product count deltas from first-seen ``new_pairs``.

    A user's factors are their row of scores multiplied by the product factors, so updates are additive.
    """
    factor_deltas = multiply(
        scores.toDF("row", "column", "value"), product_factors
    ).toDF("user_id", "factors")
    counts = _product_counts(new_pairs, product_factors.table)
    users = (
        scores.select("user_id")
        .distinct()
        .join(counts, "user_id", "left")
        .join(factor_deltas, "user_id", "left")
    )
    state_columns = {
        "is_new": lit(True),
        "refreshed": isnotnull("factors"),
        "factors": coalesce("factors", zero_vector(product_factors.width)),
    }
    return users.fillna(0).withColumns(state_columns).select(*FOLD_IN_COLUMNS)


def merge_fold_in_state(updates: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Merge ``updates`` from :func:`fold_in` with ``previous_state``, returning only the updated users."""
    joined = updates.join(
        previous_state.select("user_id", struct("*").alias("old")), "user_id", "left"
    )
    return joined.select(
        "user_id",
        coalesce("old.is_new", "is_new").alias("is_new"),
        greatest("old.refreshed", "refreshed").alias("refreshed"),
        *(
            (col(name) + zeroifnull(f"old.{name}")).alias(name)
            for name in ("known_products", "unknown_products")
        ),
        coalesce(
            zip_with(
                "factors", "old.factors", lambda delta, previous: delta + previous
            ),
            "factors",
        ).alias("factors"),
    )


def dense_id_index(interactions: DataFrame) -> DataFrame:
    """Assign users and products their zero-based row and column indices in the score matrix, ordered by ID."""
    ids = (
        interactions.filter(has_user_and_product_ids())
        .select(explode_entities())
        .distinct()
    )
    return row_numbers(ids, ["entity"], ["entity_id"], "idx", start=0)


def top_products(
    user_factors: DataFrame,
    product_factors: DataFrame,
    top_k: int,
    seen: DataFrame | None,
) -> DataFrame:
    """Return each user's ``top_k`` products by predicted score, excluding the pairs in ``seen``."""
    matches = nearest(
        user_factors,
        VectorTable(product_factors),
        Search(top_k, DotProduct()),
        lists.as_exclusions(seen),
    )
    return lists.as_recommendations(matches)


def recommend_personalized(
    users: DataFrame,
    model: FactorModel,
    catalog: DataFrame,
    top_k: int = 10,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`top_products` from the catalog for ``users`` with factors, capped by an optional ``limit`` column."""
    if "limit" in users.columns:
        queries = model.users.join(
            broadcast_if_small(users.select(col("user_id").alias("id"), "limit")), "id"
        )
    else:
        queries = lists.filter_by_ids(model.users, users, "user_id")
    return top_products(
        queries, lists.filter_by_ids(model.products, catalog, "product_id"), top_k, seen
    )


def recommend(
    users: DataFrame,
    model: FactorModel,
    catalog: DataFrame,
    top_k: int = 10,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`recommend_personalized`, falling back to top-rated products for users without factors."""
    cold_start_users = lists.find_missing_users(
        users, model.users.withColumnRenamed("id", "user_id")
    )
    personalized = recommend_personalized(
        users, model, catalog, top_k, seen
    ).withColumn("reason", lit("collaborative_filtering"))
    fallback = lists.recommend_top_rated(cold_start_users, catalog, top_k, seen).drop(
        "cb_score"
    )
    return personalized.union(fallback.withColumn("reason", lit(COLD_START_REASON)))


def similar_users(
    model: FactorModel,
    top_k: int = 10,
    recall: float | None = None,
    query_ids: DataFrame | None = None,
) -> DataFrame:
    """Find each user's nearest neighbours by cosine similarity.

    ``query_ids`` restricts the users queried. ``recall`` enables approximate search with that target recall.
    """
    candidates = VectorTable(model.users)
    queries = (
        candidates
        if query_ids is None
        else VectorTable(lists.filter_by_ids(candidates.table, query_ids, "user_id"))
    )
    matches = neighbours(
        queries, Search(top_k, FACTOR_COSINE, recall=recall), among=candidates
    )
    return lists.as_neighbours(matches, "user_id", "similar_user_id")


def similar_items(
    model: FactorModel,
    catalog: DataFrame,
    top_k: int = 10,
    query_ids: DataFrame | None = None,
) -> DataFrame:
    """Find each product's nearest neighbours in the catalog by the cosine similarity of their factors.

    ``query_ids`` restricts the products queried.
    """
    candidates = VectorTable(lists.filter_by_ids(model.products, catalog, "product_id"))
    queries = (
        model.products
        if query_ids is None
        else lists.filter_by_ids(model.products, query_ids, "product_id")
    )
    matches = neighbours(
        VectorTable(queries), Search(top_k, FACTOR_COSINE), among=candidates
    )
    return lists.as_neighbours(matches, "product_id", "similar_product_id")


def stored_vector_neighbours(
    vectors: DataFrame, width: int, top_k: int = 10
) -> DataFrame:
    """Find nearest neighbours by cosine similarity within a table of ``id`` and ``vector``.

    Only vectors with exactly ``width`` elements, all finite, are considered.
    """
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.filter((size("vector") == width) & is_finite).select(
        "id", col("vector").cast("array<double>")
    )
    return neighbours(VectorTable(valid_vectors), Search(top_k))
