"""Offline evaluation of the recommendation models."""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from recoloom.functions.behavior import has_user_and_product_ids
from recoloom.functions.clock import DAY
from recoloom.functions.literals import array_literal
from recoloom.operators.joins import prepare_dimension, join_dimension
from recoloom.operators.lineage import materialize
from recoloom.operators.matrices import VectorTable, residuals
from recoloom.operators.sampling import flag_exact_fraction, sample_exactly
from recoloom.operators.summaries import combine_summaries
from recoloom.operators.svd import Decomposition
from recoloom.plans import collaborative, content, hybrid
from recoloom.plans.collaborative import RANK, SEED, FactorModel
from recoloom.plans.encoding import ContentSpace
from recoloom.plans.features import PAIR_KEY, interaction_counts

TEST_FRACTION = Fraction(1, 5)
HOLDOUT_DAYS = 30
ERROR_DECIMALS = 6

# Singular values below this fraction of the largest are numerical noise.
SINGULAR_VALUE_TOLERANCE = 1e-6


def train_test_split(
    pairs: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for a seeded random sample of exactly ``test_fraction`` of the pairs, otherwise 'train'."""
    flagged = flag_exact_fraction(pairs, PAIR_KEY, test_fraction, seed, "split")
    return flagged.withColumn("split", when(col("split"), "test").otherwise("train"))


def split_by_time(
    interactions: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split interactions with user and product IDs into train and test sets, holding out the last ``holdout_days``."""
    valid_interactions = interactions.filter(has_user_and_product_ids())
    cutoff = valid_interactions.agg(
        timestamp_micros(unix_micros(F.max("event_ts")) - holdout_days * DAY)
    )
    is_train = col("event_ts") < materialize(cutoff).scalar()
    return valid_interactions.filter(is_train), valid_interactions.filter(~is_train)


def sample_users(
    interactions: DataFrame, sample_size: int = 100, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample of active users, unweighted by activity."""
    by_user = interactions.filter(col("user_id").isNotNull()).groupBy("user_id")
    user_counts = by_user.agg(count("*").alias("total_interactions"))
    return sample_exactly(
        user_counts, ["user_id"], sample_size, seed, "sample_no"
    ).select("sample_no", *user_counts.columns)


def explained_variance(matrix: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Return the explained variance ratio (``share``) of each ``component``, numbered from 1."""
    # A column's variance is the variance within its stored entries plus that between them and its implicit zeros.
    density = count("*") / max(user_factors.count(), 1)
    variance = density * var_pop("value") + density * (1 - density) * avg("value") ** 2
    total_variance = (
        matrix.groupBy("column")
        .agg(variance.alias("variance"))
        .agg(F.sum("variance"))
        .scalar()
    )
    by_component = user_factors.select(posexplode("vector")).groupBy(
        (col("pos") + 1).alias("component")
    )
    variances = by_component.agg(var_pop("col").alias("variance"))
    return variances.select(
        "component", try_divide("variance", total_variance).alias("share")
    )


def spectrum(decomposition: Decomposition) -> DataFrame:
    """Return the singular value and cumulative explained variance of each component."""
    raw_values = decomposition.singular_values
    singular_values = np.where(
        raw_values < SINGULAR_VALUE_TOLERANCE * raw_values.max(initial=0.0),
        0.0,
        raw_values,
    )
    ordered_ratios = sort_array(collect_list(struct("component", "share")))["share"]
    variance_ratios = explained_variance(decomposition.matrix, decomposition.rows).agg(
        ordered_ratios.alias("shares")
    )
    component = col("pos") + 1
    cumulative_ratio = aggregate(
        F.slice("shares", 1, component), lit(0.0), lambda acc, ratio: acc + ratio
    )
    return variance_ratios.select(
        "shares", posexplode(array_literal(singular_values.tolist(), "double"))
    ).select(
        component.alias("component"),
        col("col").alias("singular_value"),
        cumulative_ratio.alias("cumulative_explained_variance"),
    )


def prediction_errors(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Return one row of ``evaluated_pairs``, ``rmse`` and ``mae`` over pairs whose user and product have factors."""
    sparse_matrix = pairs.select(*PAIR_KEY, "interaction_score").toDF(
        "row", "column", "value"
    )
    errors = residuals(sparse_matrix, model.users, VectorTable(model.products)).toDF(
        "error"
    )
    return errors.agg(
        count("*").alias("evaluated_pairs"),
        sqrt(avg(col("error") ** 2)).alias("rmse"),
        avg(F.abs("error")).alias("mae"),
    )


def holdout_evaluation(
    pairs: DataFrame, rank: int = RANK, seed: int = SEED
) -> DataFrame:
    """Fit a model on the training set from :func:`train_test_split` and return one row of split sizes and test errors."""
    split = materialize(train_test_split(pairs, seed=seed))
    is_test = col("split") == "test"
    split_sizes = split.agg(
        count_if(~is_test).alias("train_pairs"), count_if(is_test).alias("test_pairs")
    )
    errors = prediction_errors(
        collaborative.fit(split.filter(~is_test), rank), split.filter(is_test)
    )
    return combine_summaries(split_sizes, errors.fillna(0.0))


def ranking_evaluation(
    interactions: DataFrame, catalog: DataFrame, top_k: int = 10
) -> DataFrame:
    """Compute hit rate, precision and recall at ``top_k`` for each approach, using a time-based split.

    Targets are the catalog products that a user first interacted with during the holdout period.
    """
    train, test = split_by_time(interactions)
    test_pairs = (
        join_dimension(
            test, prepare_dimension(catalog.select("product_id")), "product_id", "inner"
        )
        .select(*PAIR_KEY)
        .distinct()
    )
    seen = materialize(train.select(*PAIR_KEY).distinct())
    targets = materialize(
        test_pairs.join(seen, PAIR_KEY, "left_anti").withColumn("is_target", lit(True))
    )
    users = materialize(interaction_counts(targets.groupBy("user_id").count(), train))
    recommendations = hybrid.compare_approaches(
        users, hybrid.fit(train, catalog), catalog, top_k, seen
    )
    user_hits = recommendations.join(targets, PAIR_KEY, "left").groupBy(
        "approach", "user_id"
    )
    user_hits = user_hits.agg(
        count("*").alias("entries"), count("is_target").alias("hits")
    )
    totals = user_hits.groupBy("approach").agg(
        F.sum("entries").alias("recommendations"),
        F.sum("hits").alias("hits"),
        count_if(col("hits") > 0).alias("users_hit"),
    )
    test_counts = users.agg(
        count("*").alias("users_evaluated"), F.sum("count").alias("target_pairs")
    )
    approaches = test_counts.select(
        explode(lit(list(hybrid.APPROACHES))).alias("approach"), "*"
    )
    metrics = {
        "hit_rate": try_divide("users_hit", "users_evaluated"),
        "list_precision": try_divide("hits", "recommendations"),
        "target_recall": try_divide("hits", "target_pairs"),
    }
    return approaches.join(totals, "approach", "left").fillna(0).withColumns(metrics)


def _coverage(ids: DataFrame, factors: DataFrame, output_col: str) -> DataFrame:
    joined = ids.toDF("id").join(
        factors.select("id", lit(True).alias("known")), "id", "left"
    )
    return joined.agg(try_divide(count("known"), count("*")).alias(output_col))


def describe_factors(
    decomposition: Decomposition, accounts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return a one-row summary of model size, training error, and coverage of ``accounts`` and ``catalog``."""
    model = FactorModel.of(decomposition)
    matrix = decomposition.matrix
    metrics = combine_summaries(
        prediction_errors(model, matrix.toDF(*PAIR_KEY, "interaction_score")),
        explained_variance(matrix, model.users).agg(
            F.sum("share").alias("explained_variance")
        ),
        model.users.agg(count("*").alias("n_users")),
        model.products.agg(count("*").alias("n_items")),
        _coverage(accounts, model.users, "user_coverage"),
        _coverage(catalog.select("product_id"), model.products, "item_coverage"),
    )
    n_cells = col("n_users").cast("double") * col("n_items")
    return metrics.select(
        "n_users",
        "n_items",
        col("evaluated_pairs").alias("n_pairs"),
        lit(len(decomposition.singular_values)).alias("n_factors"),
        (1 - try_divide("evaluated_pairs", n_cells)).alias("matrix_sparsity"),
        "explained_variance",
        F.round("rmse", ERROR_DECIMALS).alias("rmse"),
        F.round("mae", ERROR_DECIMALS).alias("mae"),
        "user_coverage",
        "item_coverage",
    )


def describe_content_lists(
    profiles: DataFrame, space: ContentSpace, catalog: DataFrame, top_k: int = 10
) -> DataFrame:
    """Summarize recommendations for all profiles in one row: mean similarity, category diversity and catalog coverage."""
    product_stats = content.recommend_personalized(profiles, space, top_k).groupBy(
        "product_id"
    )
    product_stats = product_stats.agg(
        count("*").alias("picks"), F.sum("score").alias("scores")
    )
    is_recommended = col("picks").isNotNull()
    n_recommended_categories = count_distinct(when(is_recommended, col("category")))
    metrics = catalog.join(product_stats, "product_id", "left").agg(
        coalesce(F.sum("picks"), lit(0)).alias("recommendations"),
        (F.sum("scores") / F.sum("picks")).alias("avg_similarity_score"),
        try_divide(n_recommended_categories, count_distinct("category")).alias(
            "category_diversity"
        ),
        try_divide(count_if(is_recommended), count("*")).alias("catalog_coverage"),
        (count("rating") > 0).alias("cold_start_handling"),
    )
    return combine_summaries(profiles.agg(count("*").alias("users_evaluated")), metrics)
