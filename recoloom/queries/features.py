"""User, product and user-product feature queries: full batch builds, daily incremental loads and streaming updates."""

from pyspark.sql import DataFrame, SparkSession

from recoloom.jobs import feature_etl, incremental
from recoloom.operators.lineage import materialize, new_work_dir
from recoloom.plans import features
from recoloom.sources.replay import replay
from recoloom.sources.tables import Tables
from recoloom.streaming.features import track_item_popularity, track_user_features
from recoloom.streaming.runner import StreamRun


def feature_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the source tables as CSV, build the seven feature datasets from them, and return the run record."""
    lake_dir = new_work_dir(spark, "lake")
    feature_etl.land_raw_csv(Tables(spark, data_dir), f"{lake_dir}/raw")
    return feature_etl.build_features(spark, f"{lake_dir}/raw", f"{lake_dir}/processed")


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the implicit feedback score for each user-product pair."""
    return features.user_item_matrix(Tables(spark, data_dir)["interactions"])


def user_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity metrics, distinct product and category counts, and conversion rate."""
    return features.user_behavior_features(Tables(spark, data_dir)["interactions"])


def item_popularity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's distinct user count, rating statistics, popularity score and conversion rate."""
    return features.item_popularity_features(Tables(spark, data_dir)["interactions"])


def approx_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product popularity using approximate distinct user counts."""
    return features.estimated_item_popularity(Tables(spark, data_dir)["interactions"])


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered user's activity segment and hybrid model weights."""
    tables = Tables(spark, data_dir)
    return features.user_segments(tables.accounts, tables["interactions"])


def user_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's interaction counts by category and brand, and their recommendation strategy."""
    tables = Tables(spark, data_dir)
    return features.user_analytics(
        tables.accounts, tables["interactions"], tables.catalog
    )


def product_content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write product features in wide format; return one-hot column names, price range, and scaled price and rating."""
    return feature_etl.publish_product_features(
        Tables(spark, data_dir).catalog, new_work_dir(spark, "processed")
    )


def wide_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with content features and one-hot columns for categories and top brands."""
    catalog = Tables(spark, data_dir).catalog
    content_features = materialize(features.product_content_features(catalog))
    return features.with_product_columns(catalog, content_features).select(
        "*", *features.one_hot_columns(content_features)
    )


def user_content_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user preferences in wide format; return each user's category share array and price statistics."""
    tables = Tables(spark, data_dir)
    processed_dir = new_work_dir(spark, "processed")
    return feature_etl.publish_user_preferences(
        tables["interactions"], tables.catalog, processed_dir
    )


def wide_user_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's preferences with a named share column per category."""
    tables = Tables(spark, data_dir)
    categories = features.index_categories(tables["interactions"])
    preferences = features.user_content_preferences(
        tables["interactions"], tables.catalog, categories
    )
    return preferences.select("*", *features.category_share_columns(categories))


def cf_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interaction scores with user and product features for training collaborative filtering models."""
    return features.cf_training_data_in_one_scan(
        Tables(spark, data_dir)["interactions"]
    )


def cb_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interaction scores with product content and user preferences for training content-based models."""
    tables = Tables(spark, data_dir)
    interactions = tables["interactions"]
    catalog = tables.catalog
    return features.cb_training_data(
        features.user_item_matrix(interactions),
        features.product_content_features(catalog),
        features.user_content_preferences(
            interactions, catalog, features.index_categories(interactions)
        ),
    )


def interaction_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily file drops and return each line's parse status, with typed values for valid lines."""
    return incremental.ingest_drops(
        Tables(spark, data_dir), new_work_dir(spark, "drops")
    )


def user_item_matrix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily file drops into the stored user-item matrix in date order and return the result."""
    return incremental.upsert_user_item_matrix(
        Tables(spark, data_dir), new_work_dir(spark, "matrix")
    )


def stream_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all interactions and return the final product popularity metrics."""
    tables = Tables(spark, data_dir)
    run = StreamRun.backfill(
        new_work_dir(spark, "item-popularity"), tables, "interactions"
    )
    return track_item_popularity(replay(tables, "interactions"), run).final()


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all interactions and return each user's activity metrics, top categories and recommendation strategy."""
    tables = Tables(spark, data_dir)
    run = StreamRun(new_work_dir(spark, "user-features"))
    return track_user_features(
        replay(tables, "interactions"), tables.catalog, run
    ).final()
