"""Queries for A/B experiments: config validation, variant assignment, attribution and results."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recoloom.jobs.reporting import report_experiments
from recoloom.operators.lineage import new_work_dir
from recoloom.plans import experiment_results, experiments
from recoloom.session import run_concurrently
from recoloom.sources.replay import replay
from recoloom.sources.tables import Tables
from recoloom.streaming.experiments import (
    attribute_timely_actions,
    keep_scoreboard,
    track_events,
)
from recoloom.streaming.runner import LiveTable, StreamRun


def _load_tracked_events(tables: Tables) -> DataFrame:
    return experiments.tracked_events(
        tables["experiment_events"], tables["experiments"]
    )


def _load_attributed_events(tables: Tables) -> DataFrame:
    return experiments.attribute_actions(
        _load_tracked_events(tables), tables["experiment_actions"]
    )


def _run_streaming_job(job: Callable[..., LiveTable], tables: Tables) -> DataFrame:
    log_names = ("experiment_events", "experiment_actions")
    run = StreamRun.backfill(
        new_work_dir(tables.spark, "experiments"), tables, *log_names
    )
    events, actions = run_concurrently(
        tables.spark, *(partial(replay, tables, name) for name in log_names)
    )
    return job(events, actions, tables["experiments"], run).final()


def experiment_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each experiment's traffic allocation and duration, and report any errors."""
    validated = experiments.validate_settings(Tables(spark, data_dir)["experiments"])
    return validated.select(
        "experiment_id", "total_traffic", "duration_days", "problems", "is_valid"
    )


def experiment_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each experiment with its start time, traffic allocation and tracked event count."""
    tables = Tables(spark, data_dir)
    return experiments.list_experiments(
        _load_tracked_events(tables), tables["experiments"]
    )


def experiment_user_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each registered user to a variant in every valid experiment."""
    tables = Tables(spark, data_dir)
    return experiments.assign_users(tables.accounts, tables["experiments"])


def experiment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked event with the outcome of its latest action."""
    return _load_attributed_events(Tables(spark, data_dir)).select(
        "request_id",
        "experiment_id",
        "event_ts",
        "user_id",
        "model_name",
        "response_time_ms",
        "num_recommendations",
        "user_action",
        "clicked_items_count",
        "conversion_value",
        "has_click",
        "has_purchase",
    )


def experiment_first_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 events of each experiment with their outcomes."""
    tables = Tables(spark, data_dir)
    events = experiments.attribute_actions(
        experiments.first_events(_load_tracked_events(tables)),
        tables["experiment_actions"],
    )
    return events.select("experiment_id", "event_no", *experiment_results.EVENT_COLUMNS)


def experiment_allocation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and configured traffic per variant, and report users whose assignment was not sticky."""
    tables = Tables(spark, data_dir)
    return experiments.allocation_audit(
        _load_tracked_events(tables), tables["experiments"]
    )


def experiment_variant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency, click, conversion, revenue and traffic metrics for each variant."""
    return experiment_results.variant_metrics(
        _load_attributed_events(Tables(spark, data_dir))
    )


def served_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impression, rank, click and purchase metrics for each model and product."""
    tables = Tables(spark, data_dir)
    logs = tables["experiment_events"], tables["experiment_actions"]
    return experiments.product_performance(*logs, tables["experiments"])


def experiment_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether click-through rates differ between each experiment's variants."""
    tables = Tables(spark, data_dir)
    return experiment_results.click_rate_test(
        _load_attributed_events(tables), tables["experiments"]
    )


def experiment_latency_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether response times differ between each experiment's variants."""
    tables = Tables(spark, data_dir)
    return experiment_results.latency_test(
        _load_tracked_events(tables), tables["experiments"]
    )


def experiment_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for each experiment and return its sample size, significance and winning variant."""
    return report_experiments(Tables(spark, data_dir), new_work_dir(spark, "reports"))


def experiment_tracking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event and action logs and return the tracked events with their outcomes."""
    return _run_streaming_job(track_events, Tables(spark, data_dir))


def stream_action_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event and action logs and return each event's outcome within a one-hour attribution window."""
    return _run_streaming_job(attribute_timely_actions, Tables(spark, data_dir))


def stream_experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event and action logs and return the final state of the live per-variant metrics."""
    return _run_streaming_job(keep_scoreboard, Tables(spark, data_dir))
