"""JSON reports on experiments and on the service's current state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    left,
    lit,
    md5,
    regexp_replace,
    sort_array,
    struct,
)

from recoloom.plans import (
    alerts,
    experiment_results,
    experiments,
    model_health,
    monitoring,
)
from recoloom.session import run_concurrently
from recoloom.sources.files import (
    JSON_OPTIONS,
    overwrite_json_document,
    read_json_documents,
)
from recoloom.sources.tables import Tables

DASHBOARD_ALERTS = 10


def _safe_folder_name(column: str) -> Column:
    """Build a readable, filesystem-safe name, with a hash suffix to avoid collisions after sanitizing."""
    return concat_ws(
        "-", regexp_replace(left(column, lit(80)), r"\W", "_"), md5(column)
    )


def report_experiments(tables: Tables, out_dir: str) -> DataFrame:
    """Write one JSON report per experiment, each in its own partition directory, and return the summaries."""
    configs = tables["experiments"]
    events = tables["experiment_events"]
    attributed = experiments.attribute_actions(
        experiments.tracked_events(events, configs), tables["experiment_actions"]
    )
    reports = experiment_results.reports(
        attributed, configs, as_of=events.agg(F.max("event_ts")).scalar()
    )
    output_df = reports.withColumn("report", _safe_folder_name("experiment_id"))
    report_dir = f"{out_dir}/experiment_reports"
    output_df.write.mode("overwrite").partitionBy("report").options(
        **JSON_OPTIONS
    ).json(report_dir)
    return read_json_documents(tables.spark, report_dir, output_df.schema).select(
        *experiment_results.SUMMARY_COLUMNS
    )


def publish_dashboard(tables: Tables, out_dir: str) -> DataFrame:
    """Write the current dashboard, with model grades and recent alerts, as one JSON document; return its metrics."""
    request_log = tables["request_log"]

    def get_latest_alerts() -> DataFrame:
        metrics = alerts.window_metrics(
            monitoring.deduplicate_requests(request_log),
            alerts.active_rules(tables["alert_rules"]),
        )
        return alerts.recent_alerts(metrics).filter(col("alert_no") <= DASHBOARD_ALERTS)

    def to_sorted_array(small_df: DataFrame) -> Column:
        return small_df.agg(sort_array(collect_list(struct("*")))).scalar()

    metrics_df, alerts_df = run_concurrently(
        tables.spark,
        lambda: monitoring.current_dashboard(
            request_log, monitoring.latest_time(request_log)
        ),
        get_latest_alerts,
    )
    details = {
        "models": to_sorted_array(model_health.performance_grades(request_log)),
        "recent_alerts": to_sorted_array(alerts_df),
    }
    return overwrite_json_document(
        metrics_df.withColumns(details), f"{out_dir}/dashboard"
    ).select(*metrics_df.columns)
