"""Access to the e-commerce input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recoloom.sources.schemas import SCHEMAS


def build_product_catalog(products: DataFrame) -> DataFrame:
    """Return one row per product. The source export contains duplicates and null product IDs."""
    return products.filter(col("product_id").isNotNull()).dropDuplicates(["product_id"])


def get_distinct_user_ids(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null user IDs across the given DataFrames."""
    user_ids = df.select("user_id")
    for other_df in other_dfs:
        user_ids = user_ids.union(other_df.select("user_id"))
    return user_ids.dropna().distinct()


@dataclass(frozen=True)
class Tables:
    """Reader for a data directory with one Parquet file or dataset per table, named ``<table>.parquet``.

    ``overrides`` maps table names to DataFrames to use instead of reading from the directory.
    """

    spark: SparkSession
    folder: str
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Return the raw table, including duplicates and nulls. Raises immediately if the table is missing."""
        if name in self.overrides:
            return self.overrides[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @property
    def catalog(self) -> DataFrame:
        """The product catalog, deduplicated by product ID."""
        return build_product_catalog(self["products"])

    @property
    def accounts(self) -> DataFrame:
        """Distinct user IDs from the users table."""
        return get_distinct_user_ids(self["users"])

    @property
    def visitors(self) -> DataFrame:
        """Distinct user IDs from the users and interactions tables."""
        return get_distinct_user_ids(self["users"], self["interactions"])
