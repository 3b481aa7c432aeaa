"""Interaction scoring, user activity segments and collaborative filtering weights."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from recoloom.functions.bands import bucketize_exclusive

# Implicit feedback weight per interaction type; unknown types get the same weight as a view.
INTERACTION_WEIGHTS = {
    "view": 1.0,
    "like": 2.0,
    "add_to_cart": 3.0,
    "review": 4.0,
    "purchase": 5.0,
}
DEFAULT_WEIGHT = 1.0


def interaction_weight() -> Column:
    """Return the weight for a row's ``interaction_type``."""
    interaction_type = col("interaction_type")
    weight_cases = (
        when(interaction_type == name, weight)
        for name, weight in INTERACTION_WEIGHTS.items()
    )
    return coalesce(*weight_cases, lit(DEFAULT_WEIGHT))


def count_interactions(interaction_type: str) -> Column:
    """Return an aggregate expression that counts interactions of the given type."""
    return count_if(col("interaction_type") == interaction_type)


def has_user_and_product_ids() -> Column:
    """Check that both ids are non-null, so the interaction maps to a cell of the user-item matrix."""
    return col("user_id").isNotNull() & col("product_id").isNotNull()


def popularity_score(
    interactions_col: str, users_col: str, purchases_col: str
) -> Column:
    """Compute popularity as a weighted sum of three counts, with the user count weighted slightly higher."""
    return 0.3 * col(interactions_col) + 0.4 * col(users_col) + 0.3 * col(purchases_col)


def activity_level(interaction_count: Column) -> Column:
    """Bucket a user's interaction count into an activity level for use as a training feature."""
    return bucketize_exclusive(interaction_count, [(20, "low"), (50, "medium")], "high")


def segment(interaction_count: Column) -> Column:
    """Assign a user's segment for the offline blend based on their interaction count."""
    return bucketize_exclusive(
        interaction_count,
        [(5, "cold_start"), (15, "sparse"), (30, "moderate")],
        "active",
    )


def offline_cf_weight(interaction_count: Column) -> Column:
    """Return the collaborative filtering weight for the offline blend; thresholds follow :func:`segment`."""
    return bucketize_exclusive(interaction_count, [(5, 0.2), (15, 0.4), (30, 0.6)], 0.7)


def serving_strategy(interaction_count: Column) -> Column:
    """Select the serving strategy based on a user's interaction count."""
    bands = [(1, "cold_start"), (5, "content_based_heavy"), (10, "balanced_hybrid")]
    return bucketize_exclusive(interaction_count, bands, "collaborative_heavy")


def serving_cf_weight(interaction_count: Column) -> Column:
    """Return the collaborative filtering weight at serving time; thresholds follow :func:`serving_strategy`."""
    return bucketize_exclusive(interaction_count, [(5, 0.4), (10, 0.6)], 0.7)
