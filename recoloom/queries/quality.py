"""Data quality checks and profiling queries for validating the raw data before training."""

from pyspark.sql import DataFrame, SparkSession

from recoloom.jobs.feature_etl import land_and_measure
from recoloom.operators.lineage import new_work_dir
from recoloom.plans import quality
from recoloom.plans.lists import first_per_category
from recoloom.sources.raw_csv import RAW_TABLES
from recoloom.sources.tables import Tables


def _load_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: Tables(spark, data_dir)[name] for name in RAW_TABLES}


def raw_csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three source tables as CSV, read them back, and profile every column."""
    return land_and_measure(Tables(spark, data_dir), new_work_dir(spark, "raw"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five checks for null keys and for interactions that reference unknown users or products."""
    return quality.data_quality_report(**_load_raw_tables(spark, data_dir))


def orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs referenced by interactions but missing from the users or products table."""
    return quality.orphan_ids(**_load_raw_tables(spark, data_dir))


def dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row profile of the raw data: counts, value ranges, completeness and rating sparsity."""
    return quality.dataset_profile(**_load_raw_tables(spark, data_dir))


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, for every numeric column."""
    return quality.numeric_column_profile(_load_raw_tables(spark, data_dir))


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts, percentages and ranks for interaction type, category, brand, gender and spending power."""
    return quality.value_distributions(_load_raw_tables(spark, data_dir))


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact size and sparsity of the implicit and explicit feedback user-item matrices."""
    return quality.matrix_sparsity(Tables(spark, data_dir)["interactions"])


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate size and density of both user-item matrices, to size a training run cheaply."""
    return quality.estimated_matrix_size(Tables(spark, data_dir)["interactions"])


def category_first_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two products in each category as a catalog preview."""
    preview = first_per_category(Tables(spark, data_dir).catalog, 2)
    return preview.select(
        "category", "place", "product_id", "product_name", "price", "rating"
    )
