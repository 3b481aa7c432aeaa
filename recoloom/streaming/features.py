"""Product and user features computed incrementally from the interaction stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
)

from recoloom.functions import behavior
from recoloom.operators.copies import deduplicate_by_key
from recoloom.operators.joins import prepare_dimension, join_dimension
from recoloom.operators.lineage import materialize
from recoloom.operators.ranking import top_per_group
from recoloom.plans.affinity import FAVOURITE_CATEGORIES
from recoloom.plans.features import PAIR_KEY
from recoloom.streaming.runner import LiveTable, StreamRun


def track_item_popularity(interactions: DataFrame, run: StreamRun) -> LiveTable:
    """Maintain per-product popularity features, including an exact distinct user count."""
    # Streaming doesn't support distinct aggregations, so count each user-product pair's first occurrence as an extra row.
    distinct_pairs = deduplicate_by_key(
        interactions.filter(behavior.has_user_and_product_ids()).select(*PAIR_KEY),
        PAIR_KEY,
    )
    product_interactions = interactions.filter(col("product_id").isNotNull()).select(
        "product_id", "interaction_type", "event_ts"
    )
    counts = (
        product_interactions.unionByName(distinct_pairs, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            count_if(col("user_id").isNull()).alias("total_interactions"),
            count("user_id").alias("unique_users_interacted"),
            behavior.count_interactions("purchase").alias("total_purchases"),
            F.max("event_ts").alias("last_interaction"),
        )
    )
    count_cols = ["total_interactions", "unique_users_interacted", "total_purchases"]
    popularity = behavior.popularity_score(*count_cols).alias("popularity_score")
    table = run.table(interactions, "item_popularity", "product_id")
    return run.maintain(
        table, counts.select("product_id", *count_cols, popularity, "last_interaction")
    )


def _aggregate_activity(activity: DataFrame, *key_cols: str) -> DataFrame:
    return activity.groupBy(*key_cols).agg(
        F.sum("n").alias("n"), F.max("last_interaction").alias("last_interaction")
    )


def _build_user_features(category_counts: DataFrame) -> DataFrame:
    sorted_categories = sort_array(collect_list(struct("place", "category")))
    non_null_categories = category_counts.filter(col("category").isNotNull())
    ranked_categories = top_per_group(
        non_null_categories,
        ["user_id"],
        [desc("n"), "category"],
        FAVOURITE_CATEGORIES,
        "place",
    )
    top_categories = ranked_categories.groupBy("user_id").agg(
        sorted_categories["category"].alias("top_categories")
    )
    total_interactions = col("n")
    user_totals = _aggregate_activity(category_counts, "user_id").join(
        top_categories, "user_id", "left"
    )
    return user_totals.select(
        "user_id",
        total_interactions.alias("total_interactions"),
        "last_interaction",
        coalesce("top_categories", array()).alias("top_categories"),
        behavior.serving_strategy(total_interactions).alias("recommendation_strategy"),
        behavior.serving_cf_weight(total_interactions).alias("cf_weight"),
    )


def track_user_features(
    interactions: DataFrame, catalog: DataFrame, run: StreamRun
) -> LiveTable:
    """Maintain each user's activity, top categories and serving strategy.

    Counts per user and category are stored in a separate table, and each micro-batch upserts only the affected users.
    """
    # Rows with a null category are counted too. Key columns can't be null, so the category is wrapped in a struct.
    counts_table = run.table(interactions, "category_counts", "user_id", "shelf")
    features_table = run.table(interactions, "user_features", "user_id")
    categories = prepare_dimension(catalog.select("product_id", "category"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = join_dimension(batch_df, categories, "product_id")
        batch_counts = materialize(
            _aggregate_activity(
                enriched_df.withColumn("shelf", struct("category")), "user_id", "shelf"
            )
        )
        previous_counts = counts_table.read_before(
            batch_id, batch_counts.schema, matching=batch_counts.select("user_id")
        )
        updated_counts = counts_table.upsert(
            _aggregate_activity(
                previous_counts.union(batch_counts), "user_id", "shelf"
            ),
            batch_id,
        )
        features_table.upsert(
            _build_user_features(
                updated_counts.withColumn("category", col("shelf.category"))
            ),
            batch_id,
        )

    activity = interactions.select(
        *PAIR_KEY, lit(1).alias("n"), col("event_ts").alias("last_interaction")
    )
    return run.maintain(
        features_table, activity.filter(col("user_id").isNotNull()), process_batch
    )
