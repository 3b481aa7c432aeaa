"""Encode product content as named features.

Brand, price, rating and text produce at most 120 features in total, stored in a dense ``vector``.
Category cardinality is unbounded, so ``labels`` stores categories sparsely as label-weight pairs.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    get,
    inline,
    lit,
    posexplode_outer,
    stddev_pop,
    struct,
    transform,
    when,
)

from recoloom.functions import product
from recoloom.functions.literals import array_literal
from recoloom.functions.sketches import approx_quantile
from recoloom.operators.lineage import materialize
from recoloom.operators.matrices import VectorTable
from recoloom.operators.ordered import exact_percentiles
from recoloom.operators.search import PartedCosine
from recoloom.operators.spread import repartition_evenly
from recoloom.operators.summaries import as_scalar_subquery, single_row_df
from recoloom.plans import tfidf
from recoloom.plans.features import top_brands
from recoloom.session import run_concurrently

FEATURE_FAMILIES = ("category", "brand", "price", "rating", "text")
NORMALIZED = "normalized"
ATTRIBUTE_COLUMNS = ("product_id", "category", "brand", "price", "rating")
CONTENT_COLUMNS = ("vector", "labels")
LABELS_SCHEMA = "array<struct<label: string, weight: double>>"


class Feature(NamedTuple):
    """The name of one dimension of the content vector, such as ("brand", "Acme")."""

    family: str
    feature: str


@dataclass(frozen=True)
class ContentSpace:
    """Each product's ``vector`` and ``labels``, with the feature name of each vector dimension."""

    features: Sequence[Feature]
    products: VectorTable

    @property
    def similarity(self) -> PartedCosine:
        """Cosine similarity split by feature family, so a search can bound each family independently."""
        return PartedCosine(
            tuple(accumulate(Counter(family for family, _ in self.features).values()))
        )

    def family_sizes(self) -> dict[str, int]:
        """Return the number of features in each of the :data:`FEATURE_FAMILIES`."""
        sizes = Counter(family for family, _ in self.features)
        sizes["category"] = (
            self.products.table.select(category_of("labels"))
            .dropna()
            .distinct()
            .count()
        )
        return {family: sizes[family] for family in FEATURE_FAMILIES}


def category_of(labels_col: str) -> Column:
    """Extract a product's category from ``labels_col``."""
    return get(labels_col, 0)["label"].alias("category")


class _FeatureBlock(NamedTuple):
    """A contiguous slice of the content vector."""

    family: str
    names: Sequence[str]
    values: Column


def _price_moments(catalog: DataFrame) -> DataFrame:
    stddev = when(F.min("price") < F.max("price"), stddev_pop("price"))
    return catalog.agg(avg("price").alias("mean"), stddev.alias("spread"))


def _price_quartiles(catalog: DataFrame) -> DataFrame:
    return exact_percentiles(catalog, [], "price", product.QUARTILES)


def price_rating_bins(catalog: DataFrame) -> DataFrame:
    """Compute each product's price z-score, exact price quartile and rating bin."""
    return catalog.select(
        "product_id",
        product.zscore(col("price"), as_scalar_subquery(_price_moments(catalog))).alias(
            "price_zscore"
        ),
        product.price_category(
            col("price"), as_scalar_subquery(_price_quartiles(catalog))
        ).alias("price_category"),
        product.rating_category(col("rating")).alias("rating_category"),
    )


def estimated_price_bins(catalog: DataFrame) -> DataFrame:
    """Assign each product an approximate price quartile, using a quantile sketch to avoid a sort."""
    estimates = approx_quantile("price", list(product.QUARTILES.values()))
    quartiles = catalog.agg(
        *(estimates[index].alias(name) for index, name in enumerate(product.QUARTILES))
    )
    price_bin = product.price_category(col("price"), col("quartiles")).alias(
        "price_category"
    )
    return catalog.withColumn("quartiles", as_scalar_subquery(quartiles)).select(
        "product_id", "price", "quartiles.*", price_bin
    )


def _one_hot(family: str, labels: Sequence[str], value: Column) -> _FeatureBlock:
    names = array_literal(labels, "string")
    return _FeatureBlock(
        family,
        labels,
        transform(names, lambda name: name.eqNullSafe(value).cast("double")),
    )


def _scaled_feature(family: str, value: Column) -> _FeatureBlock:
    return _FeatureBlock(family, [NORMALIZED], array(coalesce(value, lit(0.0))))


def _fit_attributes(catalog: DataFrame) -> list[_FeatureBlock]:
    brands, price_moments = run_concurrently(
        catalog.sparkSession,
        lambda: top_brands(catalog).first().brands,
        lambda: _price_moments(catalog).first(),
    )
    return [
        _one_hot("brand", sorted(brands), col("brand")),
        _scaled_feature("price", product.zscore(col("price"), price_moments)),
        _scaled_feature("rating", product.scaled_rating(col("rating"))),
    ]


def _assemble(catalog: DataFrame, blocks: Sequence[_FeatureBlock]) -> ContentSpace:
    blocks = sorted(blocks, key=lambda block: FEATURE_FAMILIES.index(block.family))
    category_labels = array(
        struct(col("category").alias("label"), lit(1.0).alias("weight"))
    )
    labels = F.filter(category_labels, lambda entry: entry["label"].isNotNull()).cast(
        LABELS_SCHEMA
    )
    vectors = catalog.select(
        "product_id", concat(*(block.values for block in blocks)), labels
    ).toDF("id", *CONTENT_COLUMNS)
    return ContentSpace(
        [Feature(block.family, name) for block in blocks for name in block.names],
        VectorTable(vectors),
    )


def reduced_space(catalog: DataFrame) -> ContentSpace:
    """Build the lightweight feature space used for serving: category, top brands, price z-score and scaled rating."""
    attributes = materialize(catalog.select(*ATTRIBUTE_COLUMNS))
    return _assemble(attributes, _fit_attributes(attributes))


class TokenizedCatalog:
    """A product catalog that is tokenized once and materialized for reuse."""

    def __init__(self, catalog: DataFrame, stop_words: DataFrame):
        documents = repartition_evenly(
            catalog.select(*ATTRIBUTE_COLUMNS, "product_name", "description"),
            "product_id",
        )
        self.products = materialize(tfidf.tokenize(documents, stop_words))
        self.vocabulary = tfidf.vocabulary(self.products)

    def idf(self) -> Mapping[str, float]:
        """Return the inverse document frequency of each vocabulary term, sorted by term."""
        return {row.term: row.idf for row in sorted(self.vocabulary.collect())}


def full_space(catalog: TokenizedCatalog) -> ContentSpace:
    """Build the :func:`reduced_space` features plus price quartile, rating bin and TF-IDF text features."""
    attribute_blocks, quartiles, idf = run_concurrently(
        catalog.products.sparkSession,
        lambda: _fit_attributes(catalog.products),
        lambda: _price_quartiles(catalog.products).first(),
        catalog.idf,
    )
    extra_blocks = [
        _one_hot(
            "price",
            product.PRICE_LABELS,
            product.price_category(col("price"), quartiles),
        ),
        _one_hot(
            "rating",
            list(product.RATING_BINS.values()),
            product.rating_category(col("rating")),
        ),
        _FeatureBlock("text", list(idf), col("term_weights")),
    ]
    return _assemble(
        tfidf.with_text_vectors(catalog.products, idf), attribute_blocks + extra_blocks
    )


def explode_features(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Explode the content columns into rows of ``family``, ``feature`` and ``feature_value``.

    Scaled price and rating are always included. All other features are positive when present and omitted otherwise.
    """
    dense_features = array_literal(
        (feature._asdict() for feature in features),
        "struct<family: string, feature: string>",
    )
    required_positions = [
        features.index(Feature(family, NORMALIZED)) for family in ("price", "rating")
    ]
    key_column, *extra_columns = df.drop(*CONTENT_COLUMNS).columns
    position = col("position")
    dense_feature = get(dense_features, "position")
    exploded = df.select(
        "*",
        posexplode_outer(concat("vector", "labels.weight")).alias(
            "position", "feature_value"
        ),
    )
    return exploded.filter(
        (col("feature_value") != 0) | position.isin(required_positions)
    ).select(
        key_column,
        coalesce(dense_feature["family"], lit("category")).alias("family"),
        coalesce(
            dense_feature["feature"], get("labels", position - len(features))["label"]
        ).alias("feature"),
        "feature_value",
        *extra_columns,
    )


def explode_product_features(space: ContentSpace) -> DataFrame:
    """Return the product features in long format using :func:`explode_features`."""
    return explode_features(
        space.products.table.withColumnRenamed("id", "product_id"), space.features
    )


def feature_breakdown(space: ContentSpace) -> DataFrame:
    """For each feature family, count its features, the products with any of them, and the populated values."""
    sizes = [
        {"family": family, "n_features": size}
        for family, size in space.family_sizes().items()
    ]
    family_rows = inline(
        array_literal(sizes, "struct<family: string, n_features: bigint>")
    )
    usage = explode_product_features(space).groupBy("family")
    usage = usage.agg(
        count_distinct("product_id").alias("n_products"), count("*").alias("n_values")
    )
    return (
        single_row_df(usage.sparkSession)
        .select(family_rows)
        .join(usage, "family", "left")
        .fillna(0)
    )
