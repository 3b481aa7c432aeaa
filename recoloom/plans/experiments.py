"""A/B experiments: config validation, variant assignment, and outcome attribution for served requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    conv,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    max_by,
    md5,
    size,
    struct,
    substring,
    when,
)

from recoloom.functions.bands import matching_labels
from recoloom.functions.clock import DAY, elapsed
from recoloom.operators.joins import broadcast_if_small, join_dimension
from recoloom.operators.ranking import top_per_group
from recoloom.operators.spread import cross_join
from recoloom.plans.requests import DEFAULT_MODEL, MODEL_NAMES

TRAFFIC_COLUMNS = {name: f"{name}_traffic" for name in MODEL_NAMES}
TRAFFIC_TOLERANCE = 0.01
MIN_DAYS, MAX_DAYS = 1, 30
NUM_BUCKETS = 10_000

REQUEST_KEY = ["experiment_id", "request_id"]
NO_ACTION = "no_action"


def validate_settings(experiments: DataFrame) -> DataFrame:
    """Validate each experiment, adding ``total_traffic``, ``duration_days``, ``problems`` and ``is_valid``."""
    shares = [col(name) for name in TRAFFIC_COLUMNS.values()]
    total_traffic = sum(shares)
    duration_days = elapsed("start_ts", "end_ts", DAY)
    problems = matching_labels(
        ((least(*shares) < 0) | (greatest(*shares) > 1), "traffic_range"),
        (F.abs(total_traffic - 1) > TRAFFIC_TOLERANCE, "traffic_sum"),
        (~duration_days.between(MIN_DAYS, MAX_DAYS), "duration"),
    )
    return experiments.withColumns(
        {
            "total_traffic": total_traffic,
            "duration_days": duration_days,
            "problems": problems,
            "is_valid": size(problems) == 0,
        }
    )


def _traffic_splits(experiments: DataFrame) -> DataFrame:
    return (
        validate_settings(experiments)
        .filter("is_valid")
        .select("experiment_id", "cf_traffic", "cb_traffic")
    )


def user_bucket() -> Column:
    """Hash ``user_id`` into a bucket. Uses MD5 so the assignment is deterministic and reproducible across systems."""
    return (
        conv(substring(md5("user_id"), 1, 8), 16, 10).cast("bigint") % NUM_BUCKETS
    ).cast("int")


def _variant_for_bucket(bucket: Column) -> Column:
    cf_end = col("cf_traffic") * NUM_BUCKETS
    cb_end = cf_end + col("cb_traffic") * NUM_BUCKETS
    return (
        when(bucket < cf_end, "cf").when(bucket < cb_end, "cb").otherwise(DEFAULT_MODEL)
    )


def assign_users(users: DataFrame, experiments: DataFrame) -> DataFrame:
    """Assign each user to a variant in every valid experiment."""
    bucketed = cross_join(
        users.select("user_id", user_bucket().alias("bucket")),
        _traffic_splits(experiments),
    )
    return bucketed.select(
        "experiment_id",
        "user_id",
        "bucket",
        _variant_for_bucket(col("bucket")).alias("assigned_model"),
    )


def route_calls(calls: DataFrame, experiments: DataFrame) -> DataFrame:
    """Add ``tracked`` (the experiment is valid) and the ``model_name`` to serve. Untracked calls get the default model."""
    return join_dimension(
        calls, broadcast_if_small(_traffic_splits(experiments)), "experiment_id"
    ).select(
        *calls.columns,
        col("cf_traffic").isNotNull().alias("tracked"),
        _variant_for_bucket(user_bucket()).alias("model_name"),
    )


def filter_known_variants(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Filter batch or streaming events to those with a known experiment and model."""
    experiment_ids = broadcast_if_small(experiments.select("experiment_id"))
    return events.filter(col("model_name").isin(*MODEL_NAMES)).join(
        experiment_ids, "experiment_id", "left_semi"
    )


def tracked_events(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Apply :func:`filter_known_variants`, deduplicate by request, and replace ``recommendations`` with its size."""
    with_counts = events.withColumn(
        "num_recommendations", size("recommendations")
    ).drop("recommendations")
    return filter_known_variants(with_counts, experiments).dropDuplicates(REQUEST_KEY)


def last_action_value(column: str) -> Column:
    """Return an aggregate that takes ``column`` from a request's latest action. Duplicate actions don't affect it."""
    return max_by(column, struct("action_ts", "action_id")).alias(column)


def action_label(action: Column) -> Column:
    """Return ``action``, or 'no_action' if it is null or empty."""
    return when(action != "", action).otherwise(NO_ACTION)


def attribute_actions(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Join each tracked event to the outcome of its latest action, with no limit on the attribution window."""
    latest_actions = actions.withColumn(
        "clicked_items_count", size("clicked_items")
    ).groupBy(*REQUEST_KEY)
    latest_actions = latest_actions.agg(
        last_action_value("user_action"),
        last_action_value("clicked_items_count"),
        last_action_value("conversion_value"),
    )
    action = action_label(col("user_action"))
    return events.join(latest_actions, REQUEST_KEY, "left").withColumns(
        {
            "user_action": action,
            "clicked_items_count": coalesce("clicked_items_count", lit(0)),
            "conversion_value": coalesce("conversion_value", lit(0.0)),
            "has_click": action == "click",
            "has_purchase": action == "purchase",
        }
    )


def product_performance(
    events: DataFrame, actions: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Compute impressions, reach, average position, and click and purchase metrics per model and product.

    A product counts once per event, at its first position. Only the event's latest action is attributed.
    """
    known_events = filter_known_variants(events, experiments).withColumn(
        "shown", col("recommendations.product_id")
    )
    latest_actions = actions.groupBy(*REQUEST_KEY).agg(
        last_action_value("user_action"), last_action_value("clicked_items")
    )
    requests = known_events.select(
        *REQUEST_KEY, "model_name", "user_id", "shown"
    ).dropDuplicates(REQUEST_KEY)
    exploded_product_id = explode(array_distinct(array_compact("shown")))
    impressions = requests.join(latest_actions, REQUEST_KEY, "left").withColumn(
        "product_id", exploded_product_id
    )
    action = when(
        array_contains("clicked_items", col("product_id")), col("user_action")
    )
    totals = impressions.groupBy("model_name", "product_id").agg(
        count("*").alias("impressions"),
        count_distinct("user_id").alias("users_reached"),
        avg(array_position("shown", col("product_id"))).alias("avg_position"),
        count_if(action == "click").alias("clicks"),
        count_if(action == "purchase").alias("purchases"),
    )
    rate_numerators = {"click_through_rate": "clicks", "conversion_rate": "purchases"}
    return totals.withColumns(
        {
            rate: col(count_col) / col("impressions")
            for rate, count_col in rate_numerators.items()
        }
    )


def first_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest ``limit`` events per experiment, numbered by ``event_no``."""
    return top_per_group(
        events, ["experiment_id"], ["event_ts", "request_id"], limit, "event_no"
    )


def traffic_allocation() -> Column:
    """Build a map column from model name to configured traffic share."""
    return map_from_arrays(
        array(*map(lit, TRAFFIC_COLUMNS)), array(*TRAFFIC_COLUMNS.values())
    )


def list_experiments(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """List every experiment with its start time, traffic shares and tracked event count."""
    return experiments.join(
        events.groupBy("experiment_id").count(), "experiment_id", "left"
    ).select(
        "experiment_id",
        "experiment_name",
        "start_ts",
        *TRAFFIC_COLUMNS.values(),
        coalesce("count", lit(0)).alias("total_events"),
    )


def allocation_audit(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compare observed and configured traffic per variant, and count its users also exposed to another variant."""
    per_user = events.groupBy("experiment_id", "user_id").agg(
        count("*").alias("events"),
        *(count_if(col("model_name") == model).alias(model) for model in MODEL_NAMES),
    )

    def aggregate_counts(model: str) -> Column:
        variant_events = col(model)
        return struct(
            F.sum(variant_events).alias("events"),
            count_if(variant_events > 0).alias("users"),
            count_if((variant_events > 0) & (variant_events < col("events"))).alias(
                "switched"
            ),
        ).alias(model)

    def build_audit_struct(model: str) -> Column:
        event_count, user_count, switched_users = (
            coalesce(f"{model}.{field}", lit(0))
            for field in ("events", "users", "switched")
        )
        return struct(
            lit(model).alias("model_name"),
            col(TRAFFIC_COLUMNS[model]).alias("configured_share"),
            event_count.alias("event_count"),
            (event_count / col("events")).alias("observed_share"),
            user_count.alias("user_count"),
            switched_users.alias("switched_users"),
        )

    per_experiment = per_user.groupBy("experiment_id").agg(
        F.sum("events").alias("events"), *map(aggregate_counts, MODEL_NAMES)
    )
    variant_rows = inline(array(*map(build_audit_struct, MODEL_NAMES)))
    return experiments.join(per_experiment, "experiment_id", "left").select(
        "experiment_id", variant_rows
    )
