"""Data quality checks and profiling for the raw tables, run before model training."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    least,
    length,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from recoloom.functions.behavior import has_user_and_product_ids
from recoloom.functions.sketches import approx_distinct_count
from recoloom.operators.ordered import exact_percentiles, running_totals
from recoloom.operators.summaries import combine_summaries

NUMERIC_COLUMNS = {
    "products": ("price", "rating", "num_reviews"),
    "users": ("age", "avg_purchase_value", "total_purchases"),
    "interactions": ("rating", "product_price"),
}
CATEGORICAL_COLUMNS = {
    "products": ("category", "brand"),
    "users": ("gender", "spending_power"),
    "interactions": ("interaction_type",),
}


def explode_entities() -> Column:
    """Explode each row's user and product IDs into two rows of ``entity`` and ``entity_id``."""
    return inline(
        array(
            struct(lit("user").alias("entity"), col("user_id").alias("entity_id")),
            struct(
                lit("product").alias("entity"), col("product_id").alias("entity_id")
            ),
        )
    )


def _find_unmatched_ids(
    products: DataFrame, users: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return the IDs in interactions, including nulls, that match no user or product.

    Aggregating before the join avoids skew from hot keys.
    """
    known_ids = users.select(
        lit("user").alias("entity"), col("user_id").alias("entity_id")
    ).union(products.select(lit("product"), "product_id"))
    referenced_ids = (
        interactions.select(explode_entities(), "event_ts")
        .groupBy("entity", "entity_id")
        .agg(
            count("*").alias("interaction_count"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )
    return referenced_ids.join(
        known_ids.distinct(), ["entity", "entity_id"], "left_anti"
    )


def orphan_ids(
    products: DataFrame, users: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return the non-null IDs that appear in interactions but are missing from the user or product table."""
    return _find_unmatched_ids(products, users, interactions).filter(
        col("entity_id").isNotNull()
    )


def data_quality_report(
    products: DataFrame, users: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Run five null-key and referential integrity checks and report the failing row count for each."""

    def count_incomplete_rows(
        df: DataFrame, table_name: str, *required_columns: str
    ) -> DataFrame:
        is_incomplete = reduce(
            Column.__or__, (col(column).isNull() for column in required_columns)
        )
        return df.agg(
            count("*").alias(table_name),
            count_if(is_incomplete).alias(f"incomplete_{table_name}"),
        )

    def count_unmatched_references(entity: str) -> Column:
        reference_count = F.sum(when(col("entity") == entity, col("interaction_count")))
        return coalesce(reference_count, lit(0)).alias(f"unknown_{entity}")

    counts = combine_summaries(
        _find_unmatched_ids(products, users, interactions).agg(
            count_unmatched_references("user"), count_unmatched_references("product")
        ),
        count_incomplete_rows(
            products, "products", "product_id", "product_name", "category"
        ),
        count_incomplete_rows(users, "users", "user_id"),
        count_incomplete_rows(interactions, "interactions", "user_id", "product_id"),
    )
    checks = {
        "products_null_keys": ("products", "incomplete_products"),
        "users_null_id": ("users", "incomplete_users"),
        "interactions_null_ids": ("interactions", "incomplete_interactions"),
        "interactions_unknown_user": ("interactions", "unknown_user"),
        "interactions_unknown_product": ("interactions", "unknown_product"),
    }
    check_results = [
        struct(
            lit(name).alias("check_name"),
            col(total_col).alias("total_rows"),
            col(failed_col).alias("bad_rows"),
            (col(failed_col) == 0).alias("passed"),
        )
        for name, (total_col, failed_col) in checks.items()
    ]
    all_passed = greatest(*(failed_col for _, failed_col in checks.values())) == 0
    return counts.select(inline(array(*check_results)), all_passed.alias("all_passed"))


def _aggregate_to_rows(df: DataFrame, summaries: list[Column]) -> DataFrame:
    """Compute several structs of aggregates in one pass and return one row per struct, even for empty input."""
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def _density(pairs_col: str, users: str, items_col: str) -> Column:
    return try_divide(col(pairs_col), col(users).cast("double") * col(items_col))


def matrix_sparsity(interactions: DataFrame) -> DataFrame:
    """Compute the size and sparsity of the user-item matrix, for all pairs and for rated pairs only."""
    pair_counts = (
        interactions.filter(has_user_and_product_ids())
        .groupBy("user_id", "product_id")
        .agg((count("rating") > 0).alias("rated"))
        .select(explode_entities(), "rated")
        .groupBy("entity", "entity_id")
        .agg(count("*").alias("implicit"), count_if("rated").alias("rated"))
    )
    is_user = col("entity") == "user"
    summaries = [
        struct(
            lit(kind).alias("matrix_kind"),
            count_if(is_user & (col(kind) > 0)).alias("n_users"),
            count_if(~is_user & (col(kind) > 0)).alias("n_items"),
            coalesce(F.sum(when(is_user, col(kind))), lit(0)).alias("n_pairs"),
        )
        for kind in ("implicit", "rated")
    ]
    density = _density("n_pairs", "n_users", "n_items")
    return _aggregate_to_rows(pair_counts, summaries).withColumns(
        {"density": density, "sparsity": 1 - density}
    )


def estimated_matrix_size(interactions: DataFrame) -> DataFrame:
    """Estimate the :func:`matrix_sparsity` metrics to about 1% error, in one scan that shuffles only sketches."""
    summaries = [
        struct(
            lit(kind).alias("matrix_kind"),
            count_if(condition).alias("row_count"),
            approx_distinct_count(["user_id"], condition).alias("approx_users"),
            approx_distinct_count(["product_id"], condition).alias("approx_items"),
            approx_distinct_count(["user_id", "product_id"], condition).alias(
                "approx_pairs"
            ),
        )
        for kind, condition in (
            ("implicit", lit(True)),
            ("rated", col("rating").isNotNull()),
        )
    ]
    sizes = _aggregate_to_rows(
        interactions.filter(has_user_and_product_ids()), summaries
    )
    return sizes.withColumn(
        "approx_density", _density("approx_pairs", "approx_users", "approx_items")
    )


def dataset_profile(
    products: DataFrame, users: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Summarize the size, value ranges, completeness and rating sparsity of the raw data in one row."""

    def has_no_nulls(df: DataFrame) -> Column:
        return least(*map(count, df.columns)) == count("*")

    product_stats = products.agg(
        count("*").alias("product_rows"),
        count_distinct("product_id").alias("unique_products"),
        count_distinct("category").alias("categories"),
        count_distinct("brand").alias("brands"),
        has_no_nulls(products).alias("products_complete"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    user_stats = users.agg(
        count("*").alias("user_rows"),
        count_distinct("user_id").alias("unique_users"),
        has_no_nulls(users).alias("users_complete"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        avg("age").alias("avg_age"),
        F.sum("total_purchases").alias("total_purchases"),
    )
    interaction_stats = interactions.agg(
        count("*").alias("interaction_rows"),
        count_distinct("user_id").alias("active_users"),
        count_distinct("product_id").alias("active_products"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    rated = matrix_sparsity(interactions.filter(col("rating").isNotNull())).filter(
        col("matrix_kind") == "rated"
    )
    sparsity = rated.select(col("sparsity").alias("rating_sparsity"))
    return combine_summaries(
        product_stats, user_stats, interaction_stats, sparsity
    ).select(
        "product_rows",
        "user_rows",
        "interaction_rows",
        "unique_products",
        "unique_users",
        "categories",
        "brands",
        "active_users",
        "active_products",
        "first_ts",
        "last_ts",
        "products_complete",
        "users_complete",
        "min_price",
        "max_price",
        "min_rating",
        "max_rating",
        "min_age",
        "max_age",
        "avg_age",
        "total_purchases",
        "rating_sparsity",
    )


def _unpivot_tables(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, tuple[str, ...]],
    value_type: str,
) -> DataFrame:
    dfs = [
        tables[table]
        .select(
            lit(table).alias("table_name"),
            *(col(name).cast(value_type) for name in names),
        )
        .unpivot("table_name", list(names), "column_name", "column_value")
        for table, names in columns.items()
    ]
    return reduce(DataFrame.union, dfs)


def numeric_column_profile(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, tuple[str, ...]] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Compute counts, mean, standard deviation, range and exact quartiles for the given columns of each table."""

    def summarize(table: str, name: str) -> Column:
        value = col(name).cast("double")
        return struct(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            count_if(value.isNull()).alias("null_count"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    keys = ["table_name", "column_name"]
    dfs = [
        _aggregate_to_rows(tables[table], [summarize(table, name) for name in names])
        for table, names in columns.items()
    ]
    values = _unpivot_tables(tables, columns, "double")
    quartiles = exact_percentiles(
        values, keys, "column_value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    profile = reduce(DataFrame.union, dfs).join(quartiles, keys, "left")
    return profile.select(*profile.drop("max_value").columns, "max_value")


def value_distributions(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, tuple[str, ...]] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Compute the count, percentage of all rows and frequency rank of each non-null value in the given columns."""
    keys = ["table_name", "column_name"]
    counts = (
        _unpivot_tables(tables, columns, "string")
        .groupBy(*keys, "column_value")
        .agg(count("*").alias("row_count"))
    )
    counts = counts.withColumn("values", col("column_value").isNotNull().cast("int"))
    ranked = running_totals(
        counts, keys, [desc("row_count"), "column_value"], ["row_count", "values"]
    )
    return ranked.filter(col("column_value").isNotNull()).select(
        "column_name",
        "column_value",
        "row_count",
        (100 * col("row_count") / col("row_count_total")).alias("percentage"),
        col("values_so_far").cast("int").alias("value_rank"),
    )


def column_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, distinct values and (for strings) characters per column, to detect data loss in a copy."""

    def summarize(table: str, name: str, column_type: str) -> Column:
        total_chars = (
            coalesce(F.sum(length(name)), lit(0))
            if column_type == "string"
            else lit(None)
        )
        return struct(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
            total_chars.cast("bigint").alias("total_chars"),
        )

    dfs = [
        _aggregate_to_rows(df, [summarize(table, *column) for column in df.dtypes])
        for table, df in tables.items()
    ]
    return reduce(DataFrame.union, dfs)
