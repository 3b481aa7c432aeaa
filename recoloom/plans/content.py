"""Content-based filtering: user profiles are interaction-weighted means of product feature vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from recoloom.functions.behavior import interaction_weight
from recoloom.functions.product import scaled_rating
from recoloom.functions.vectors import cosine, zero_vector
from recoloom.operators.joins import prepare_dimension, join_dimension
from recoloom.operators.lineage import materialize
from recoloom.operators.matrices import VectorTable, multiply
from recoloom.operators.ranking import SCORE_DECIMALS, score_desc_keys, top_per_group
from recoloom.operators.search import Search, nearest, neighbours
from recoloom.operators.spread import cross_join
from recoloom.plans import lists
from recoloom.plans.encoding import (
    CONTENT_COLUMNS,
    LABELS_SCHEMA,
    ContentSpace,
    category_of,
)


def _collect_sorted_labels() -> Column:
    """Aggregate ``label`` and ``weight`` into a sorted array of structs, skipping null labels."""
    return sort_array(
        collect_list(when(col("label").isNotNull(), struct("label", "weight")))
    ).alias("labels")


def _to_weighted_means(totals: DataFrame) -> DataFrame:
    """Convert weighted sums to profiles by dividing by ``total_weight``."""
    total_weight = col("total_weight")
    return totals.select(
        "user_id",
        transform("vector", lambda total: total / total_weight).alias("vector"),
        transform(
            "labels",
            lambda entry: entry.withField("weight", entry["weight"] / total_weight),
        ).alias("labels"),
        "total_interactions",
        total_weight,
    )


def user_profiles(interactions: DataFrame, space: ContentSpace) -> DataFrame:
    """Build each user's content profile, with ``total_interactions`` and ``total_weight``.

    Unknown products are treated as zero vectors.
    """
    by_pair = interactions.filter(col("user_id").isNotNull()).groupBy(
        "user_id", "product_id"
    )
    pairs = materialize(
        by_pair.agg(
            F.sum(interaction_weight()).alias("weight"), count("*").alias("times")
        )
    )
    categories = (
        space.products.for_joining()
        .select("id", category_of("labels"))
        .toDF("product_id", "label")
    )
    totals = (
        join_dimension(pairs, categories, "product_id")
        .groupBy("user_id", "label")
        .agg(F.sum("weight").alias("weight"), F.sum("times").alias("times"))
        .groupBy("user_id")
        .agg(
            _collect_sorted_labels(),
            F.sum("times").alias("total_interactions"),
            F.sum("weight").alias("total_weight"),
        )
    )
    vector_sums = multiply(
        pairs.drop("times").toDF("row", "column", "value"), space.products
    ).toDF("user_id", "vector")
    joined = totals.join(vector_sums.hint("merge"), "user_id", "left")
    return _to_weighted_means(
        joined.withColumn(
            "vector", coalesce("vector", zero_vector(len(space.features)))
        )
    )


def merge_profiles(updates: DataFrame, previous_profiles: DataFrame) -> DataFrame:
    """Merge ``updates`` with ``previous_profiles`` by weighted mean, returning only the updated users."""
    joined = updates.join(
        previous_profiles.select("user_id", struct("*").alias("old")), "user_id", "left"
    )

    def weighted_sum(current: Column, previous: Column) -> Column:
        return zeroifnull(current * col("total_weight")) + zeroifnull(
            previous * col("old.total_weight")
        )

    label_maps = (
        map_from_entries(coalesce(labels_col, array()))
        for labels_col in ("labels", "old.labels")
    )
    labels = sort_array(
        map_entries(
            map_zip_with(
                *label_maps,
                lambda _, current, previous: weighted_sum(current, previous),
            )
        )
    )
    totals = joined.select(
        "user_id",
        zip_with("vector", coalesce("old.vector", array()), weighted_sum).alias(
            "vector"
        ),
        labels.cast(LABELS_SCHEMA).alias("labels"),
        *(
            (col(name) + zeroifnull(f"old.{name}")).alias(name)
            for name in ("total_interactions", "total_weight")
        ),
    )
    return _to_weighted_means(totals)


def _as_queries(profiles: DataFrame, *extra_columns: Column) -> DataFrame:
    return profiles.select(col("user_id").alias("id"), *CONTENT_COLUMNS, *extra_columns)


def recommend_personalized(
    profiles: DataFrame,
    space: ContentSpace,
    top_k: int = 10,
    seen: DataFrame | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Return the ``top_k`` products most similar to each profile, excluding the pairs in ``seen``.

    ``recall`` enables approximate search with that target recall.
    """
    search = Search(top_k, space.similarity, recall=recall)
    return lists.as_recommendations(
        nearest(
            _as_queries(profiles), space.products, search, lists.as_exclusions(seen)
        )
    )


def recommend(
    users: DataFrame,
    profiles: DataFrame,
    space: ContentSpace,
    catalog: DataFrame,
    top_k: int = 10,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`recommend_personalized`, falling back to top-rated products for ``users`` without a profile."""
    matched_profiles = profiles.join(users, "user_id", "left_semi")
    cold_start_users = lists.find_missing_users(users, profiles)
    personalized = recommend_personalized(
        matched_profiles, space, top_k, seen
    ).withColumn("reason", lit("content_based_user_profile"))
    fallback = lists.recommend_top_rated(cold_start_users, catalog, top_k, seen).drop(
        "cf_score"
    )
    return personalized.union(
        fallback.withColumn("reason", lit("cold_start_highest_rated"))
    )


def _top_matches_per_category(
    queries: DataFrame, space: ContentSpace, top_k: int
) -> DataFrame:
    candidates = VectorTable(
        space.products.table.withColumn("group", category_of("labels")).dropna(
            subset="group"
        )
    )
    matches = nearest(
        queries, candidates, Search(top_k, space.similarity, per_group=True)
    )
    return lists.as_recommendations(matches).withColumnRenamed("group", "category")


def _top_rated_per_category(catalog: DataFrame, top_k: int) -> DataFrame:
    rated_products = catalog.select(
        "category", "product_id", scaled_rating(col("rating")).alias("score")
    ).dropna()
    return top_per_group(
        rated_products,
        ["category"],
        score_desc_keys("score", "product_id"),
        top_k,
        "rec_rank",
    )


def _union_with_fallback(personalized: DataFrame, fallback: DataFrame) -> DataFrame:
    columns = ["user_id", "category", "rec_rank", "product_id", "score"]
    return personalized.select(*columns, lit(True).alias("personalized")).union(
        fallback.select(*columns, lit(False))
    )


def recommend_per_category(
    users: DataFrame,
    profiles: DataFrame,
    space: ContentSpace,
    catalog: DataFrame,
    top_k: int = 10,
) -> DataFrame:
    """Recommend products per user and category, ranked by profile similarity or, for cold-start users, by rating."""
    personalized = _top_matches_per_category(
        _as_queries(profiles.join(users, "user_id", "left_semi")), space, top_k
    )
    fallback = cross_join(
        lists.find_missing_users(users, profiles),
        _top_rated_per_category(catalog, top_k),
    )
    return _union_with_fallback(personalized, fallback)


def recommend_in_categories(
    user_categories: DataFrame,
    profiles: DataFrame,
    space: ContentSpace,
    catalog: DataFrame,
    top_k: int = 10,
) -> DataFrame:
    """Like :func:`recommend_per_category`, but only for the given distinct ``user_id`` and ``category`` pairs."""
    queries = _as_queries(
        join_dimension(user_categories, profiles, "user_id", "inner"),
        col("category").alias("group"),
    )
    cold_start_pairs = join_dimension(
        user_categories, profiles.select("user_id"), "user_id", "left_anti"
    )
    fallback = join_dimension(
        cold_start_pairs, _top_rated_per_category(catalog, top_k), "category", "inner"
    )
    return _union_with_fallback(
        _top_matches_per_category(queries, space, top_k), fallback
    )


def similar_products(
    space: ContentSpace,
    top_k: int = 10,
    recall: float | None = None,
    query_ids: DataFrame | None = None,
) -> DataFrame:
    """Find each product's nearest neighbours by content similarity.

    ``query_ids`` restricts the products queried. ``recall`` enables approximate search with that target recall.
    """
    queries = (
        space.products
        if query_ids is None
        else VectorTable(
            lists.filter_by_ids(space.products.table, query_ids, "product_id")
        )
    )
    matches = neighbours(
        queries, Search(top_k, space.similarity, recall=recall), among=space.products
    )
    return lists.as_neighbours(matches, "product_id", "similar_product_id")


def same_category_products(
    space: ContentSpace,
    catalog: DataFrame,
    limit: int = 5,
    query_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the first ``limit`` other products in each product's category, with their cosine similarity.

    Results are ranked in catalog order. ``query_ids`` restricts the products queried.
    """
    product_features = (
        space.products.for_joining()
        .select("id", struct(*CONTENT_COLUMNS))
        .toDF("product_id", "content")
    )
    products = catalog.join(product_features, "product_id")
    candidate_struct = struct(
        "place", "product_id", "content", "product_name", "brand", "price"
    )
    # Take one extra candidate per category because self-matches are filtered out below.
    candidates = lists.first_per_category(products, limit + 1).groupBy("category")
    candidates = prepare_dimension(
        candidates.agg(sort_array(collect_list(candidate_struct)).alias("shelf"))
    )
    matches = F.slice(
        F.filter(
            "shelf", lambda candidate: candidate["product_id"] != col("product_id")
        ),
        1,
        limit,
    )
    queries = (
        products
        if query_ids is None
        else products.join(query_ids, "product_id", "left_semi")
    )
    return (
        join_dimension(
            queries.select("product_id", "category", "content"),
            candidates,
            "category",
            "inner",
        )
        .select(
            "product_id",
            "category",
            "content",
            posexplode(matches).alias("position", "other"),
        )
        .select(
            "product_id",
            (col("position") + 1).alias("sim_rank"),
            col("other.product_id").alias("similar_product_id"),
            F.round(cosine(col("content"), col("other.content")), SCORE_DECIMALS).alias(
                "score"
            ),
            "category",
            "other.product_name",
            "other.brand",
            "other.price",
        )
    )
