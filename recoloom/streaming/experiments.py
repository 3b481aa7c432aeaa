"""Streaming experiment outcomes, computed from serving events and user actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from recoloom.functions.clock import MINUTE
from recoloom.operators.copies import deduplicate_by_key
from recoloom.operators.joins import join_dimension
from recoloom.plans.experiments import (
    REQUEST_KEY,
    action_label,
    last_action_value,
    filter_known_variants,
)
from recoloom.streaming.runner import LiveTable, StreamRun

ATTRIBUTION_MINUTES = 60

# Running sums use decimals so that retracting earlier values leaves no floating-point error.
EXACT_DECIMAL_TYPE = "decimal(38, 12)"


def _build_outcome_stream(
    events: DataFrame, actions: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Build a stream that emits a tracked event's outcome whenever the event or one of its actions arrives.

    The streams are unioned and aggregated instead of joined. This keeps one state row per request
    regardless of arrival order, and reduces each request's actions to the latest one before the shuffle.
    """
    event_cols = ["event_ts", "user_id", "model_name", "response_time_ms"]
    served_events = filter_known_variants(events, experiments).select(
        *REQUEST_KEY, struct(*event_cols).alias("event")
    )
    request_state = (
        served_events.unionByName(actions, allowMissingColumns=True)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.max("event").alias("event"),
            last_action_value("user_action"),
            last_action_value("clicked_items"),
            last_action_value("conversion_value"),
        )
    )
    return request_state.filter(col("event").isNotNull()).select(
        "request_id",
        "experiment_id",
        "event.*",
        "user_action",
        coalesce("clicked_items", array()).alias("clicked_items"),
        coalesce("conversion_value", lit(0.0)).alias("conversion_value"),
    )


def track_events(
    events: DataFrame, actions: DataFrame, experiments: DataFrame, run: StreamRun
) -> LiveTable:
    """Maintain a table of tracked events, each with the outcome of its latest action."""
    return run.maintain(
        run.table(events, "events", "request_id"),
        _build_outcome_stream(events, actions, experiments),
    )


def _compute_metric_deltas(outcomes: DataFrame, taken_back: bool = False) -> DataFrame:
    metric_exprs = {
        "total_requests": lit(1).cast("bigint"),
        "click_count": col("user_action").eqNullSafe("click").cast("bigint"),
        "purchase_count": col("user_action").eqNullSafe("purchase").cast("bigint"),
        "latency_sum": col("response_time_ms").cast(EXACT_DECIMAL_TYPE),
        "revenue_sum": col("conversion_value").cast(EXACT_DECIMAL_TYPE),
    }
    delta_cols = [
        (-expr if taken_back else expr).alias(name)
        for name, expr in metric_exprs.items()
    ]
    return outcomes.select("experiment_id", "model_name", *delta_cols)


def _aggregate_experiment_metrics(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("experiment_id", "model_name")
    totals = totals.agg(*(F.sum(name).alias(name) for name in deltas.columns[2:]))
    total_requests = col("total_requests")
    return totals.select(
        "experiment_id",
        "model_name",
        total_requests,
        (col("latency_sum").cast("double") / total_requests).alias(
            "avg_response_time_ms"
        ),
        "click_count",
        "purchase_count",
        (col("click_count") / total_requests).alias("click_through_rate"),
        (col("purchase_count") / total_requests).alias("conversion_rate"),
        col("revenue_sum").cast("double").alias("total_revenue"),
        "latency_sum",
        "revenue_sum",
    )


def keep_scoreboard(
    events: DataFrame, actions: DataFrame, experiments: DataFrame, run: StreamRun
) -> LiveTable:
    """Maintain per-variant metrics incrementally by adding updated outcomes and retracting their previous values."""
    outcomes_table = run.table(events, "outcomes", "request_id")
    metrics_table = run.table(events, "scoreboard", "experiment_id", "model_name")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_outcomes = outcomes_table.upsert(batch_df, batch_id)
        previous_outcomes = outcomes_table.read_before(
            batch_id,
            updated_outcomes.schema,
            matching=updated_outcomes.select("request_id"),
        )
        deltas = _compute_metric_deltas(updated_outcomes).union(
            _compute_metric_deltas(previous_outcomes, taken_back=True)
        )
        metrics_table.replace(
            _aggregate_experiment_metrics(
                deltas.union(metrics_table.read_before(batch_id, deltas.schema))
            ),
            batch_id,
        )

    stream = _build_outcome_stream(events, actions, experiments).drop(
        "event_ts", "user_id", "clicked_items"
    )
    return LiveTable(
        run.maintain(metrics_table, stream, process_batch).query,
        lambda: metrics_table.read().drop("latency_sum", "revenue_sum"),
    )


def _get_attributed_outcomes(
    events: DataFrame, actions: DataFrame, window_micros: int
) -> DataFrame:
    delay = unix_micros("action_ts") - unix_micros("event_ts")
    attributed_actions = join_dimension(
        actions, events.select(*REQUEST_KEY, "event_ts"), REQUEST_KEY, "inner"
    ).filter(delay.between(0, window_micros))
    latest_actions = attributed_actions.groupBy(*REQUEST_KEY).agg(
        count("*").alias("action_count"),
        last_action_value("user_action"),
        last_action_value("action_ts"),
        last_action_value("conversion_value"),
    )
    return events.join(latest_actions, REQUEST_KEY, "left").select(
        "request_id",
        "experiment_id",
        "model_name",
        "event_ts",
        coalesce("action_count", lit(0)).alias("action_count"),
        action_label(col("user_action")).alias("user_action"),
        "action_ts",
        coalesce("conversion_value", lit(0.0)).alias("conversion_value"),
    )


def attribute_timely_actions(
    events: DataFrame,
    actions: DataFrame,
    experiments: DataFrame,
    run: StreamRun,
    window_minutes: int = ATTRIBUTION_MINUTES,
) -> LiveTable:
    """Maintain each tracked event's outcome, attributing only actions within ``window_minutes`` after serving.

    New rows from both streams are persisted, and the affected requests are rejoined over the relevant
    time range. Unlike a stream-stream join, this needs no watermark to emit events without
    actions, and a skewed request with many actions is spread across tasks.
    """
    served_events = filter_known_variants(events, experiments).select(
        *REQUEST_KEY, "model_name", "event_ts"
    )
    actions = actions.drop("clicked_items")
    history_table = run.table(events, "arrivals")
    outcomes_table = run.table(events, "outcomes", "request_id")
    window_micros = window_minutes * MINUTE

    def in_time_range(time_col: str, start_micros: int, end_micros: int) -> Column:
        return col(time_col).between(
            timestamp_micros(lit(start_micros)), timestamp_micros(lit(end_micros))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = history_table.upsert(batch_df, batch_id)
        ts_micros = unix_micros(coalesce("event_ts", "action_ts"))
        min_ts, max_ts = (
            new_df.agg(F.min(ts_micros), F.max(ts_micros)).fillna(0).first()
        )
        history = history_table.read()
        affected_events = history.filter(
            in_time_range("event_ts", min_ts - window_micros, max_ts)
        ).select(*served_events.columns)
        affected_events = affected_events.join(
            new_df.select(*REQUEST_KEY).distinct(), REQUEST_KEY, "left_semi"
        )
        candidate_actions = history.filter(
            in_time_range("action_ts", min_ts - window_micros, max_ts + window_micros)
        ).select(*actions.columns)
        outcomes_table.upsert(
            _get_attributed_outcomes(affected_events, candidate_actions, window_micros),
            batch_id,
        )

    combined_stream = served_events.unionByName(actions, allowMissingColumns=True)
    return run.maintain(
        outcomes_table,
        deduplicate_by_key(combined_stream, ["request_id", "action_id"]),
        process_batch,
    )
