"""Queries for the content-based model: feature extraction, user profiles and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from recoloom.jobs import incremental, training
from recoloom.jobs.model_store import REDUCED_CONTENT, SavedModel
from recoloom.operators.lineage import materialize, new_work_dir
from recoloom.plans import content, encoding, evaluation, tfidf
from recoloom.plans.encoding import ContentSpace, TokenizedCatalog
from recoloom.plans.lists import (
    TARGET_RECALL,
    SUMMARY_COLUMNS,
    recommend_top_rated,
    find_missing_users,
    with_details,
)
from recoloom.sources.tables import Tables, get_distinct_user_ids


def _build_space(tables: Tables) -> ContentSpace:
    return encoding.full_space(TokenizedCatalog(tables.catalog, tables["stop_words"]))


def _build_profiles_and_space(tables: Tables) -> tuple[DataFrame, ContentSpace]:
    space = _build_space(tables)
    return materialize(content.user_profiles(tables["interactions"], space)), space


def product_price_rating_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's standardized price, price quartile and rating bin."""
    return encoding.price_rating_bins(Tables(spark, data_dir).catalog)


def approx_price_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price quartile, using approximate quantiles as bin boundaries."""
    return encoding.estimated_price_bins(Tables(spark, data_dir).catalog)


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's TF-IDF vocabulary of the top 100 unigrams and bigrams."""
    tables = Tables(spark, data_dir)
    return TokenizedCatalog(tables.catalog, tables["stop_words"]).vocabulary


def tfidf_product_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's L2-normalized TF-IDF vector, one row per term."""
    tables = Tables(spark, data_dir)
    tokenized = TokenizedCatalog(tables.catalog, tables["stop_words"])
    return tfidf.product_weights(tokenized.products, tokenized.idf())


def product_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's full content vector, one row per feature."""
    return encoding.explode_product_features(_build_space(Tables(spark, data_dir)))


def feature_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the features in each feature family and the products that have them."""
    return encoding.feature_breakdown(_build_space(Tables(spark, data_dir)))


def user_preference_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's preference vector, one row per feature."""
    tables = Tables(spark, data_dir)
    space = _build_space(tables)
    return encoding.explode_features(
        content.user_profiles(tables["interactions"], space), space.features
    )


def user_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incremental interaction batches into the stored reduced profiles and return them, one row per feature."""
    return incremental.refresh_user_profiles(
        Tables(spark, data_dir), new_work_dir(spark, "profiles")
    )


def cb_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 content-based recommendations, or the top-rated products for cold-start users."""
    tables = Tables(spark, data_dir)
    recommendations = content.recommend(
        tables.visitors, *_build_profiles_and_space(tables), tables.catalog
    )
    return with_details(recommendations, tables.catalog)


def cb_unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's top 10 content-based recommendations, excluding products they have interacted with."""
    tables = Tables(spark, data_dir)
    interactions = tables["interactions"]
    space = _build_space(tables)
    return content.recommend_personalized(
        content.user_profiles(interactions, space), space, seen=interactions
    )


def approx_cb_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 content-based recommendations using approximate nearest neighbor search."""
    tables = Tables(spark, data_dir)
    space = _build_space(tables)
    return content.recommend_personalized(
        content.user_profiles(tables["interactions"], space),
        space,
        recall=TARGET_RECALL,
    )


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered user's top 10 products per category."""
    tables = Tables(spark, data_dir)
    return content.recommend_per_category(
        tables.accounts, *_build_profiles_and_space(tables), tables.catalog
    )


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 top-rated products for each registered user with no interaction history."""
    tables = Tables(spark, data_dir)
    cold_start_users = find_missing_users(
        tables.accounts, get_distinct_user_ids(tables["interactions"])
    )
    return with_details(
        recommend_top_rated(cold_start_users, tables.catalog, 10),
        tables.catalog,
        SUMMARY_COLUMNS,
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's 10 nearest neighbors by content similarity."""
    tables = Tables(spark, data_dir)
    return with_details(
        content.similar_products(_build_space(tables)),
        tables.catalog,
        product="similar_product_id",
    )


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's 10 approximate nearest neighbors by content similarity."""
    return content.similar_products(
        _build_space(Tables(spark, data_dir)), recall=TARGET_RECALL
    )


def same_category_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five other products from the same category for each product page."""
    catalog = Tables(spark, data_dir).catalog
    return content.same_category_products(encoding.reduced_space(catalog), catalog)


def cb_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similarity, category diversity and catalog coverage across all users' content-based recommendations."""
    tables = Tables(spark, data_dir)
    return evaluation.describe_content_lists(
        *_build_profiles_and_space(tables), tables.catalog
    )


def cb_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the full content model, and return a one-row summary."""
    return training.train_content(
        Tables(spark, data_dir), new_work_dir(spark, "models")
    )


def cb_lite_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reduced content model and return its saved product vectors, one row per feature."""
    model_dir = new_work_dir(spark, "models")
    training.export_reduced_content(Tables(spark, data_dir), model_dir)
    return encoding.explode_product_features(
        SavedModel(spark, model_dir, REDUCED_CONTENT).read_space()
    )
