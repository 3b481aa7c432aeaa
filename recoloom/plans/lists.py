"""Shared helpers for recommendation lists: output schemas, product details and the cold-start fallback."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from recoloom.functions.product import scaled_rating
from recoloom.operators.joins import (
    prepare_dimension,
    broadcast_if_small,
    join_dimension,
)
from recoloom.operators.ordered import row_numbers
from recoloom.operators.ranking import score_desc_keys, top_list, top_per_group
from recoloom.operators.spread import explode_shared_array
from recoloom.plans.charts import first_unseen_positions, seen_pages

SUMMARY_COLUMNS = ("product_name", "category", "brand", "price")
DETAIL_COLUMNS = (*SUMMARY_COLUMNS, "rating")

# The recall, relative to exact search, that approximate search is tuned to reach.
TARGET_RECALL = 0.96


def as_exclusions(seen_pairs: DataFrame | None) -> DataFrame | None:
    """Convert (``user_id``, ``product_id``) pairs to the (``query_id``, ``match_id``) pairs to exclude from a search."""
    return (
        None
        if seen_pairs is None
        else seen_pairs.select("user_id", "product_id").toDF("query_id", "match_id")
    )


def as_recommendations(matches: DataFrame) -> DataFrame:
    """Map user-to-product search results to the columns ``user_id``, ``rec_rank``, ``product_id`` and ``score``."""
    return matches.withColumnsRenamed(
        {"query_id": "user_id", "rank": "rec_rank", "match_id": "product_id"}
    )


def as_neighbours(matches: DataFrame, id_col: str, neighbour_id_col: str) -> DataFrame:
    """Map user-user or item-item search results to ``id_col``, ``sim_rank``, ``neighbour_id_col`` and ``score``."""
    return matches.withColumnsRenamed(
        {"query_id": id_col, "rank": "sim_rank", "match_id": neighbour_id_col}
    )


def with_details(
    df: DataFrame,
    catalog: DataFrame,
    detail_cols: Sequence[str] = DETAIL_COLUMNS,
    product: str = "product_id",
) -> DataFrame:
    """Append ``detail_cols`` from the catalog, using the column named by ``product`` as the join key."""
    product_dim = prepare_dimension(
        catalog.select(col("product_id").alias(product), *detail_cols)
    )
    return join_dimension(df, product_dim, product).select(*df.columns, *detail_cols)


def top_per_user(
    candidates: DataFrame,
    top_n: int,
    score_col: str = "score",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the ``top_n`` highest-scoring products per user and ``extra_keys``, with their ``rec_rank``."""
    return top_per_group(
        candidates,
        ["user_id", *extra_keys],
        score_desc_keys(score_col, "product_id"),
        top_n,
        "rec_rank",
    )


def recommend_top_rated(
    users: DataFrame,
    catalog: DataFrame,
    top_n: int,
    seen_pairs: DataFrame | None = None,
) -> DataFrame:
    """Recommend the top-rated products to each user, excluding ``seen_pairs``, with ``cf_score`` and ``cb_score``."""
    rated_products = catalog.filter(col("rating").isNotNull()).select(
        "product_id",
        col("rating").alias("cf_score"),
        scaled_rating(col("rating")).alias("cb_score"),
    )
    sort_keys = score_desc_keys("cf_score", "product_id")
    if seen_pairs is None:
        recommendations = explode_shared_array(
            users, top_list(rated_products, sort_keys, top_n, "rec_rank")
        )
    else:
        ranking = prepare_dimension(
            row_numbers(rated_products, [], sort_keys, "position", start=0)
        )
        seen_positions = join_dimension(
            join_dimension(seen_pairs, users, "user_id", "left_semi"),
            ranking,
            "product_id",
            "inner",
        )
        pages = seen_pages(seen_positions, ["user_id"]).union(
            users.select("user_id", lit(0), lit(0))
        )
        unseen_products = join_dimension(
            first_unseen_positions(pages, ["user_id"], top_n),
            ranking,
            "position",
            "inner",
        )
        recommendations = top_per_user(unseen_products, top_n, "cf_score")
    return recommendations.select(
        "user_id", "rec_rank", "product_id", "cf_score", "cb_score"
    )


def filter_by_ids(vectors: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Filter ``vectors`` to the rows whose ``id`` appears in the ``id_col`` column of ``ids``."""
    return vectors.join(
        broadcast_if_small(ids.select(col(id_col).alias("id"))), "id", "left_semi"
    )


def find_missing_users(users: DataFrame, known_users: DataFrame) -> DataFrame:
    """Return the IDs in ``users`` that are missing from ``known_users``, which has one row per user."""
    return users.select("user_id").join(
        known_users.select("user_id"), "user_id", "left_anti"
    )


def first_per_category(catalog: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` products per category by ``product_id``, with their rank in ``place``."""
    return top_per_group(
        catalog.filter(col("category").isNotNull()),
        ["category"],
        ["product_id"],
        limit,
        "place",
    )
