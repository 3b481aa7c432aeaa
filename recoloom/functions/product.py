"""Scaling and bucketing of product prices and ratings."""

from pyspark.sql import Column, Row
from pyspark.sql.functions import coalesce, lit, try_divide, when

from recoloom.functions.bands import bucketize_exclusive, bucketize_inclusive

MAX_RATING = 5.0
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Labels in ascending price order, and the fixed thresholds between them.
PRICE_LABELS = ("budget", "mid_range", "premium", "luxury")
PRICE_RANGE_LIMITS = (100.0, 500.0, 1000.0)

# Inclusive upper bound of each rating bin.
RATING_BINS = {
    3.5: "low_rating",
    4.0: "good_rating",
    4.5: "high_rating",
    5.0: "excellent_rating",
}


def price_range(price: Column) -> Column:
    """Bucket a price by fixed thresholds. A null price matches no threshold, so it gets the last label."""
    return bucketize_exclusive(
        price, zip(PRICE_RANGE_LIMITS, PRICE_LABELS), PRICE_LABELS[-1]
    )


def price_category(price: Column, quartiles: Column | Row) -> Column:
    """Bucket a price using a struct or row of :data:`QUARTILES`; return null unless the price is positive."""
    limits = [quartiles[name] for name in QUARTILES]
    return when(
        price > 0,
        bucketize_inclusive(price, zip(limits, PRICE_LABELS), PRICE_LABELS[-1]),
    )


def rating_category(rating: Column) -> Column:
    """Return the label for a rating, or null if it is out of range."""
    return when(rating > 0, bucketize_inclusive(rating, RATING_BINS.items(), None))


def scaled_rating(rating: Column) -> Column:
    """Return the rating as a fraction of :data:`MAX_RATING`."""
    return rating / MAX_RATING


def zscore(value: Column, stats: Column | Row) -> Column:
    """Standardize ``value`` using the ``mean`` and ``spread`` in ``stats``; return 0 if the spread is 0 or null."""
    standardized = try_divide(value - stats["mean"], lit(stats["spread"]))
    return when(value.isNotNull(), coalesce(standardized, lit(0.0)))
