"""Parsing and validation of raw API calls to the recommendation service."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from recoloom.operators.joins import join_dimension
from recoloom.operators.lineage import with_column_once

# Served models: collaborative filtering, content-based and hybrid. This order is used to break ties.
MODEL_NAMES = ("cf", "cb", "hybrid")
DEFAULT_MODEL = "hybrid"

DEFAULT_LENGTH = 5
MAX_LENGTH = 20

AB_ENDPOINT = "ab_test"
ACCEPTED = HTTPStatus.OK.value


def _parse_strict_json(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array and must be followed directly by a sentinel: its own MD5 digest, which the text can't contain.
    """
    digest = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))
    return when(
        try_variant_get(wrapped, "$[1]", "string") == digest,
        try_variant_get(wrapped, "$[0]", "variant"),
    )


def _get_field(name: str, sql_type: str, default: str | int | None = None) -> Column:
    """Extract a top-level field from ``document``, returning ``default`` if absent and null on a type mismatch."""
    value = try_variant_get("document", f"$.{name}", "variant")
    return when(value.isNull(), default).when(
        schema_of_variant(value) == sql_type, value.cast(sql_type)
    )


def parse_calls(api_requests: DataFrame) -> DataFrame:
    """Parse and deduplicate API calls, applying defaults. All parameters are null if the payload is malformed."""
    is_ab_test = col("endpoint") == AB_ENDPOINT
    parameters = {
        "user_id": _get_field("user_id", "STRING"),
        "num_recommendations": _get_field(
            "num_recommendations", "BIGINT", DEFAULT_LENGTH
        ).try_cast("int"),
        "model_type": when(
            ~is_ab_test, _get_field("model_type", "STRING", DEFAULT_MODEL)
        ),
        "experiment_id": when(is_ab_test, _get_field("experiment_id", "STRING")),
    }
    parsed = with_column_once(
        api_requests, "document", _parse_strict_json(col("payload"))
    ).withColumns(parameters)
    calls = parsed.select("call_id", "event_ts", "endpoint", *parameters).distinct()
    is_well_formed = (
        col("user_id").isNotNull()
        & col("num_recommendations").between(1, MAX_LENGTH)
        & coalesce("model_type", "experiment_id").isNotNull()
    )
    return calls.withColumns(
        {name: when(is_well_formed, col(name)) for name in parameters}
    )


def validate_calls(api_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add an HTTP ``status`` to the :func:`parse_calls` output. A/B calls are accepted for any user and experiment."""
    calls = parse_calls(api_requests)
    status = (
        when(col("user_id").isNull(), HTTPStatus.UNPROCESSABLE_ENTITY.value)
        .when(col("endpoint") == AB_ENDPOINT, ACCEPTED)
        .when(col("listed").isNull(), HTTPStatus.NOT_FOUND.value)
        .when(~col("model_type").isin(*MODEL_NAMES), HTTPStatus.BAD_REQUEST.value)
        .otherwise(ACCEPTED)
    )
    joined = join_dimension(calls, accounts.withColumn("listed", lit(True)), "user_id")
    return joined.select(*calls.columns, status.alias("status"))
