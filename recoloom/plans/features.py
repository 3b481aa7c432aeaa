"""User, product and user-product features, and the training sets built from them."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    lower,
    replace,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from recoloom.functions import behavior
from recoloom.functions.product import price_range, scaled_rating
from recoloom.functions.sketches import approx_distinct_count
from recoloom.functions.vectors import to_dense_vector
from recoloom.operators.joins import prepare_dimension, join_dimension
from recoloom.operators.lineage import materialize
from recoloom.operators.ordered import row_numbers
from recoloom.operators.summaries import as_scalar_subquery

TOP_BRANDS = 10

PAIR_KEY = ["user_id", "product_id"]


def user_item_matrix(interactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate implicit score, count, latest timestamp and interaction types by user, product and ``extra_keys``."""
    return (
        interactions.filter(behavior.has_user_and_product_ids())
        .groupBy(*PAIR_KEY, *extra_keys)
        .agg(
            F.sum(behavior.interaction_weight()).alias("interaction_score"),
            count("*").alias("interaction_count"),
            F.max("event_ts").alias("last_interaction"),
            sort_array(collect_set("interaction_type")).alias("interaction_types"),
        )
    )


def merge_matrices(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the pairs in ``updates`` merged with their ``existing`` aggregates, including ``last_drop_date``."""
    joined = updates.join(
        existing.select(*PAIR_KEY, struct("*").alias("old")), PAIR_KEY, "left"
    )
    merged_types = array_union(
        "interaction_types", coalesce("old.interaction_types", array())
    )
    return joined.select(
        *PAIR_KEY,
        (col("interaction_score") + coalesce("old.interaction_score", lit(0))).alias(
            "interaction_score"
        ),
        (col("interaction_count") + coalesce("old.interaction_count", lit(0))).alias(
            "interaction_count"
        ),
        greatest("last_interaction", "old.last_interaction").alias("last_interaction"),
        sort_array(merged_types).alias("interaction_types"),
        greatest("last_drop_date", "old.last_drop_date").alias("last_drop_date"),
    )


def pair_scores(interactions: DataFrame) -> DataFrame:
    """Return the non-zero entries of the user-product score matrix."""
    return user_item_matrix(interactions).select(*PAIR_KEY, "interaction_score")


def _user_ratios() -> dict[str, Column]:
    return {
        "activity_level": behavior.activity_level(col("total_interactions")),
        "purchase_conversion_rate": col("total_purchases") / col("total_interactions"),
    }


def _item_ratios() -> dict[str, Column]:
    count_cols = "total_interactions", "unique_users_interacted", "total_purchases"
    return {
        "popularity_score": behavior.popularity_score(*count_cols),
        "item_conversion_rate": col("total_purchases") / col("total_interactions"),
    }


def user_behavior_features(interactions: DataFrame) -> DataFrame:
    """Compute activity, diversity and conversion features per user."""
    return (
        interactions.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("total_interactions"),
            count_distinct("product_id").alias("unique_products_interacted"),
            count_distinct("product_category").alias("unique_categories_interacted"),
            avg("product_price").alias("avg_price_interacted"),
            behavior.count_interactions("purchase").alias("total_purchases"),
            behavior.count_interactions("view").alias("total_views"),
            behavior.count_interactions("like").alias("total_likes"),
            F.min("event_ts").alias("first_activity"),
            F.max("event_ts").alias("last_activity"),
        )
        .withColumns(_user_ratios())
    )


def item_popularity_features(interactions: DataFrame) -> DataFrame:
    """Compute reach, rating, popularity and conversion features per product."""
    return (
        interactions.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("total_interactions"),
            count_distinct("user_id").alias("unique_users_interacted"),
            avg("rating").alias("avg_user_rating"),
            count("rating").alias("rating_count"),
            behavior.count_interactions("purchase").alias("total_purchases"),
            behavior.count_interactions("view").alias("total_views"),
            F.max("event_ts").alias("last_interaction"),
        )
        .withColumns(_item_ratios())
    )


def estimated_item_popularity(interactions: DataFrame) -> DataFrame:
    """Estimate product popularity in a single shuffle, using approximate distinct user counts (about 1% error)."""
    popularity = behavior.popularity_score(
        "total_interactions", "approx_unique_users", "total_purchases"
    )
    return (
        interactions.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("total_interactions"),
            behavior.count_interactions("purchase").alias("total_purchases"),
            approx_distinct_count(
                ["user_id"], col("user_id").isNotNull(), precision=13
            ).alias("approx_unique_users"),
        )
        .withColumn("popularity_score", popularity)
    )


def interaction_counts(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add ``interaction_count`` to ``users``, defaulting to 0."""
    counts = interactions.groupBy("user_id").agg(count("*").alias("interaction_count"))
    return users.join(counts, "user_id", "left").fillna(0, "interaction_count")


def user_segments(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Assign each user an activity segment and the corresponding offline and serving blend weights."""
    interaction_count = col("interaction_count")
    offline_weight = behavior.offline_cf_weight(interaction_count)
    serving_weight = behavior.serving_cf_weight(interaction_count)
    return interaction_counts(users, interactions).select(
        "user_id",
        interaction_count,
        behavior.segment(interaction_count).alias("segment"),
        offline_weight.alias("cf_weight"),
        (1 - offline_weight).alias("cb_weight"),
        serving_weight.alias("serving_cf_weight"),
        (1 - serving_weight).alias("serving_cb_weight"),
    )


def user_analytics(
    users: DataFrame, interactions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute category and brand counts and the serving strategy for each user in ``users`` or ``interactions``."""
    product_dim = prepare_dimension(catalog.select("product_id", "category", "brand"))
    facet_counts = (
        join_dimension(
            interactions.filter(col("user_id").isNotNull()), product_dim, "product_id"
        )
        .unpivot(["user_id", "event_ts"], ["category", "brand"], "facet", "label")
        .groupBy("user_id", "facet", "label")
        .agg(count("*").alias("n"), F.max("event_ts").alias("last_interaction"))
    )

    def collect_sorted_counts(facet: str) -> Column:
        entry = struct((-col("n")).alias("order"), "label", "n")
        entries = collect_list(
            when((col("facet") == facet) & col("label").isNotNull(), entry)
        )
        return transform(sort_array(entries), lambda x: x.dropFields("order"))

    user_summaries = facet_counts.groupBy("user_id").agg(
        F.sum(when(col("facet") == "category", col("n"))).alias("total_interactions"),
        collect_sorted_counts("category").alias("categories"),
        collect_sorted_counts("brand").alias("brands"),
        F.max("last_interaction").alias("last_interaction"),
    )
    total_interactions = coalesce("total_interactions", lit(0))
    return user_summaries.join(users, "user_id", "full").select(
        "user_id",
        total_interactions.alias("total_interactions"),
        coalesce("categories", array()).alias("categories"),
        coalesce("brands", array()).alias("brands"),
        behavior.serving_strategy(total_interactions).alias("recommendation_strategy"),
        "last_interaction",
    )


def top_brands(catalog: DataFrame, top_n: int = TOP_BRANDS) -> DataFrame:
    """Return a single row whose ``brands`` array holds the ``top_n`` most frequent brands in the catalog."""
    brand_counts = catalog.filter(col("brand").isNotNull()).groupBy("brand").count()
    return (
        brand_counts.orderBy(desc("count"), "brand")
        .limit(top_n)
        .agg(collect_list("brand").alias("brands"))
    )


def product_content_features(catalog: DataFrame) -> DataFrame:
    """Compute each product's one-hot column names, price range, and price and rating normalized to [0, 1]."""
    price_stats = as_scalar_subquery(
        catalog.agg(
            F.min("price").alias("lowest"),
            (F.max("price") - F.min("price")).alias("span"),
        )
    )

    def build_column_name(prefix: str, source_col: str) -> Column:
        return concat(lit(prefix), replace(lower(source_col), lit(" "), lit("_")))

    is_top_brand = array_contains(top_brands(catalog).scalar(), col("brand"))
    return catalog.select(
        "product_id",
        "category",
        "brand",
        build_column_name("category_", "category").alias("category_column"),
        when(is_top_brand, build_column_name("brand_", "brand")).alias("brand_column"),
        price_range(col("price")).alias("price_range"),
        try_divide(col("price") - price_stats["lowest"], price_stats["span"]).alias(
            "price_normalized"
        ),
        scaled_rating(col("rating")).alias("rating_normalized"),
    )


def one_hot_columns(features: DataFrame) -> Iterator[Column]:
    """Yield a 0/1 indicator column for each one-hot column name from :func:`product_content_features`."""
    source_cols = ["category_column", "brand_column"]
    for source_col, name in sorted(
        features.unpivot([], source_cols, "source", "name")
        .dropna()
        .distinct()
        .collect()
    ):
        # The value "column" would collide with a source column name. The suffix is safe as no other name has a space.
        yield col(source_col).eqNullSafe(name).cast("int").alias(
            f"{name} flag" if name in source_cols else name
        )


def with_product_columns(catalog: DataFrame, features: DataFrame) -> DataFrame:
    """Append the columns from :func:`product_content_features` to the catalog."""
    return catalog.join(features.drop("category", "brand"), "product_id")


def index_categories(interactions: DataFrame) -> DataFrame:
    """Assign each ``product_category`` its zero-based index (``place``) in ``category_shares``."""
    categories = interactions.select("product_category").dropna().distinct()
    return prepare_dimension(
        row_numbers(categories, [], ["product_category"], "place", start=0)
    )


def user_content_preferences(
    interactions: DataFrame, catalog: DataFrame, category_index: DataFrame
) -> DataFrame:
    """Compute each user's interaction share per category from :func:`index_categories`, and catalog price statistics."""
    user_interactions = interactions.filter(col("user_id").isNotNull())
    with_prices = join_dimension(
        user_interactions,
        prepare_dimension(catalog.select("product_id", "price")),
        "product_id",
    )
    price_stats = with_prices.groupBy("user_id").agg(
        avg("price").alias("avg_preferred_price"),
        F.min("price").alias("min_preferred_price"),
        F.max("price").alias("max_preferred_price"),
        stddev_samp("price").alias("price_preference_std"),
    )
    indexed_counts = join_dimension(
        user_interactions.groupBy("user_id", "product_category").count(),
        category_index,
        "product_category",
    )
    sparse_counts = sort_array(
        collect_list(when(col("place").isNotNull(), struct("place", "count")))
    )
    per_user = indexed_counts.groupBy("user_id").agg(
        sparse_counts.alias("counts"), F.sum("count").alias("total")
    )
    shares = to_dense_vector(
        col("counts"),
        lambda entry: entry["count"] / col("total"),
        category_index.count(),
    )
    # Floating-point error can give identical prices a non-zero stddev; multiplying by this flag makes it exactly 0.
    has_price_variance = (col("min_preferred_price") < col("max_preferred_price")).cast(
        "double"
    )
    return (
        per_user.select("user_id", shares.alias("category_shares"))
        .join(price_stats, "user_id")
        .withColumn(
            "price_preference_std", col("price_preference_std") * has_price_variance
        )
    )


def category_share_columns(category_index: DataFrame) -> Iterator[Column]:
    """Yield a share column per :func:`index_categories` row. Names include the index, as some differ only in case."""
    for category, index in sorted(category_index.collect(), key=lambda row: row.place):
        yield col("category_shares")[index].alias(
            f"share_{index}_" + re.sub(r"\W", "_", category.lower())
        )


def cf_training_data(
    matrix: DataFrame, user_features: DataFrame, item_features: DataFrame
) -> DataFrame:
    """Build the collaborative filtering training set by joining pair scores to user and item features."""
    pairs = matrix.select(*PAIR_KEY, "interaction_score", "interaction_count")
    user_cols = ["activity_level", "purchase_conversion_rate"]
    item_cols = ["popularity_score", "item_conversion_rate"]
    with_user_features = join_dimension(
        pairs, user_features.select("user_id", *user_cols), "user_id"
    )
    with_all_features = join_dimension(
        with_user_features, item_features.select("product_id", *item_cols), "product_id"
    )
    return with_all_features.select(*pairs.columns, *user_cols, *item_cols)


def cf_training_data_in_one_scan(interactions: DataFrame) -> DataFrame:
    """Build :func:`cf_training_data` without stored features, deriving the ones it needs from per-pair aggregates."""
    score_agg = F.sum(behavior.interaction_weight()).alias("interaction_score")
    count_aggs = count("*").alias("interaction_count"), behavior.count_interactions(
        "purchase"
    ).alias("purchases")
    pairs = materialize(interactions.groupBy(*PAIR_KEY).agg(score_agg, *count_aggs))
    total_aggs = F.sum("interaction_count").alias("total_interactions"), F.sum(
        "purchases"
    ).alias("total_purchases")
    user_features = (
        pairs.groupBy("user_id").agg(*total_aggs).withColumns(_user_ratios())
    )
    item_totals = pairs.groupBy("product_id").agg(
        *total_aggs, count("user_id").alias("unique_users_interacted")
    )
    return cf_training_data(
        pairs.filter(behavior.has_user_and_product_ids()),
        user_features,
        item_totals.withColumns(_item_ratios()),
    )


def cb_training_data(
    matrix: DataFrame, product_features: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Join each user-product pair to its content features and user preferences, with the implicit score as target."""
    product_cols = [
        "category",
        "brand",
        "price_range",
        "price_normalized",
        "rating_normalized",
    ]
    user_cols = [name for name in preferences.columns if name != "user_id"]
    pairs = matrix.select(*PAIR_KEY, "interaction_score")
    with_product_features = join_dimension(
        pairs,
        prepare_dimension(product_features.select("product_id", *product_cols)),
        "product_id",
    )
    return join_dimension(with_product_features, preferences, "user_id").select(
        *PAIR_KEY, *product_cols, *user_cols, "interaction_score"
    )
