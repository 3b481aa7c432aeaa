"""TF-IDF weights of product names and descriptions."""

from collections.abc import Mapping

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    when,
)

from recoloom.functions.literals import array_literal
from recoloom.functions.text import word_bigrams, words
from recoloom.functions.vectors import zero_vector
from recoloom.operators.joins import broadcast_if_small, join_dimension
from recoloom.operators.ranking import top_rows

VOCABULARY_SIZE = 100
MIN_PRODUCTS_PER_TERM = 2
# Maximum number of stop words inlined in the query plan. The rest are removed with an anti join.
INLINED_STOP_WORDS = 5_000


def tokenize(catalog: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Replace each product's name and description with a ``words`` array of tokens, excluding stop words.

    The array is null if either the name or the description is null.
    """
    inlined_words = [row.word for row in stop_words.limit(INLINED_STOP_WORDS).collect()]
    text = concat("product_name", lit(" "), "description")
    tokenized = catalog.withColumn("words", words(text, inlined_words)).drop(
        "product_name", "description"
    )
    if len(inlined_words) < INLINED_STOP_WORDS:
        return tokenized
    tokens = tokenized.select("product_id", posexplode("words").alias("place", "word"))
    grouped_tokens = join_dimension(
        tokens, broadcast_if_small(stop_words), "word", "left_anti"
    ).groupBy("product_id")
    ordered_tokens = grouped_tokens.agg(
        sort_array(collect_list(struct("place", "word")))["word"].alias("kept")
    )
    filtered_words = when(col("words").isNotNull(), coalesce("kept", array()))
    return (
        tokenized.join(ordered_tokens, "product_id", "left")
        .withColumn("words", filtered_words)
        .drop("kept")
    )


def _terms() -> Column:
    return coalesce(concat("words", word_bigrams(col("words"))), array())


def vocabulary(tokenized: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the most frequent unigrams and bigrams that meet the minimum document frequency, with smoothed ``idf``."""
    # Emit each product's terms twice, raw and deduplicated, to get term and document counts in a single shuffle.
    occurrences = (
        tokenized.select(_terms().alias("terms"))
        .select(
            posexplode(array("terms", array_distinct("terms"))).alias("once", "terms")
        )
        .select("once", explode("terms").alias("term"))
    )
    top_terms = (
        occurrences.groupBy("term")
        .agg(
            F.sum(1 - col("once")).alias("term_count"), F.sum("once").alias("doc_count")
        )
        .filter(col("doc_count") >= MIN_PRODUCTS_PER_TERM)
        .orderBy(desc("term_count"), "term")
        .limit(size)
    )
    catalog_size = tokenized.agg(count("*")).scalar()
    return top_rows(top_terms, ["term"], size, "place").select(
        "term",
        (col("place") - 1).alias("term_index"),
        "term_count",
        "doc_count",
        (log((1 + catalog_size) / (1 + col("doc_count"))) + 1).alias("idf"),
    )


def with_text_vectors(tokenized: DataFrame, idf: Mapping[str, float]) -> DataFrame:
    """Add ``term_frequencies`` and L2-normalized ``term_weights`` arrays, with one element per term in ``idf``."""
    if not idf:
        return tokenized.withColumns(
            {"term_frequencies": zero_vector(0), "term_weights": zero_vector(0)}
        )
    vectors = tokenized.withColumn("terms", _terms())
    for stage in (
        CountVectorizerModel.from_vocabulary(
            list(idf), inputCol="terms", outputCol="counted"
        ),
        ElementwiseProduct(
            scalingVec=list(idf.values()), inputCol="counted", outputCol="weighted"
        ),
        Normalizer(inputCol="weighted", outputCol="scaled"),
    ):
        vectors = stage.transform(vectors)
    frequencies = vector_to_array(col("counted"))
    weights = vector_to_array(col("scaled"))
    return vectors.select(
        *tokenized.columns,
        frequencies.alias("term_frequencies"),
        weights.alias("term_weights"),
    )


def product_weights(tokenized: DataFrame, idf: Mapping[str, float]) -> DataFrame:
    """Return TF-IDF weights, with one row per product and ``idf`` term that occurs in its text."""
    entries = arrays_zip(
        array_literal(idf, "string"), "term_frequencies", "term_weights"
    )
    terms = with_text_vectors(tokenized, idf).select(
        "product_id", inline(entries).alias("term", "count", "weight")
    )
    frequency = col("count").cast("bigint").alias("term_frequency")
    return terms.filter(col("count") > 0).select(
        "product_id", "term", frequency, "weight"
    )
