"""Service health monitoring queries over the request log."""

from pyspark.sql import DataFrame, SparkSession

from recoloom.jobs import reporting, retraining
from recoloom.operators.lineage import new_work_dir
from recoloom.plans import alerts, model_health, monitoring
from recoloom.sources.replay import replay
from recoloom.sources.tables import Tables
from recoloom.streaming.monitoring import (
    log_requests,
    track_model_grades,
    track_model_windows,
    watch_thresholds,
)
from recoloom.streaming.runner import StreamRun


def _load_requests(tables: Tables) -> DataFrame:
    return monitoring.deduplicate_requests(tables["request_log"])


def _load_active_rules(tables: Tables) -> list[alerts.Rule]:
    return alerts.active_rules(tables["alert_rules"])


def _backfill(tables: Tables) -> StreamRun:
    return StreamRun.backfill(
        new_work_dir(tables.spark, "monitoring"), tables, "request_log"
    )


def monitoring_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard and return latency, error, traffic and revenue metrics for the last five minutes."""
    return reporting.publish_dashboard(
        Tables(spark, data_dir), new_work_dir(spark, "dashboard")
    )


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical snapshots of the dashboard and cost metrics at five-minute intervals."""
    return monitoring.dashboard_history(_load_requests(Tables(spark, data_dir)))


def cost_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return serving cost and ROI at the current traffic level, with optimization hints."""
    request_log = Tables(spark, data_dir)["request_log"]
    return monitoring.cost_analysis(
        monitoring.current_traffic(request_log, monitoring.latest_time(request_log))
    )


def health_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an overall health score and detected issues, based on monitoring metrics, retraining flags and cost."""
    tables = Tables(spark, data_dir)
    request_log = tables["request_log"]
    as_of, total_requests, latest_requests = model_health.log_overview(request_log)
    flags = model_health.retraining_flags(
        latest_requests, tables["retraining_jobs"], as_of
    )
    return monitoring.health_summary(request_log, flags, as_of, total_requests)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p95 latency per model and hour."""
    return monitoring.estimated_hourly_latency(_load_requests(Tables(spark, data_dir)))


def model_performance_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's performance grade over its last 20 requests."""
    return model_health.performance_grades(Tables(spark, data_dir)["request_log"])


def model_rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's average latency and accuracy over a rolling 20-request window, one row per request."""
    return model_health.rolling_performance(Tables(spark, data_dir)["request_log"])


def retraining_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the models that need retraining and list the reasons."""
    tables = Tables(spark, data_dir)
    request_log = tables["request_log"]
    latest_requests = model_health.latest_requests(request_log)
    return model_health.retraining_flags(
        latest_requests, tables["retraining_jobs"], monitoring.latest_time(request_log)
    )


def retrain_flagged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the flagged models, and report each model's latest run."""
    out_dir = new_work_dir(spark, "retraining")
    return retraining.retrain_flagged_models(
        Tables(spark, data_dir), f"{out_dir}/models", f"{out_dir}/predictions"
    )


def trailing_request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return threshold breaches in the trailing window ending at each request."""
    tables = Tables(spark, data_dir)
    return alerts.trailing_alerts(_load_requests(tables), _load_active_rules(tables))


def sliding_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return threshold breaches in sliding windows with a one-minute slide interval."""
    tables = Tables(spark, data_dir)
    return alerts.sliding_alerts(_load_requests(tables), _load_active_rules(tables))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent alerts, with counts by severity."""
    tables = Tables(spark, data_dir)
    return alerts.recent_alerts(
        alerts.window_metrics(_load_requests(tables), _load_active_rules(tables))
    )


def request_logging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return the cleaned monitoring table."""
    tables = Tables(spark, data_dir)
    return log_requests(replay(tables, "request_log"), _backfill(tables)).final()


def monitoring_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return each alert rule's window metrics and severities."""
    tables = Tables(spark, data_dir)
    return watch_thresholds(
        replay(tables, "request_log"), _load_active_rules(tables), _backfill(tables)
    ).final()


def stream_model_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return each model's traffic metrics over five-minute sliding windows."""
    tables = Tables(spark, data_dir)
    return track_model_windows(replay(tables, "request_log"), _backfill(tables)).final()


def stream_model_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return each model's final performance grade."""
    tables = Tables(spark, data_dir)
    return track_model_grades(replay(tables, "request_log"), _backfill(tables)).final()
