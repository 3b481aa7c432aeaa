"""Aggregate storefront feedback on API calls into daily model metrics, retraining flags and release numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    size,
    struct,
    when,
)

from recoloom.functions.clock import utc_date
from recoloom.operators.lineage import materialize
from recoloom.operators.ranking import SCORE_DECIMALS, top_per_group
from recoloom.plans.experiments import route_calls
from recoloom.plans.model_health import SPAN, shortcomings
from recoloom.plans.requests import ACCEPTED, MODEL_NAMES, validate_calls
from recoloom.session import run_concurrently
from recoloom.sources.tables import Tables
from recoloom.streaming.experiments import EXACT_DECIMAL_TYPE
from recoloom.streaming.runner import LiveTable, StreamRun

MODEL_DAY_KEYS = ["call_date", "model_name"]
# Order matters: structs compare field by field, so the max struct is the latest report.
FEEDBACK_COLUMNS = (
    "feedback_ts",
    "feedback_id",
    "success",
    "conversion_value",
    "response_time_ms",
    "accuracy_score",
)


def _get_accepted_calls(calls: DataFrame, tables: Tables) -> DataFrame:
    accepted_calls = validate_calls(calls, tables.accounts).filter(
        col("status") == ACCEPTED
    )
    model_name = coalesce("model_type", "model_name").alias("model_name")
    routed_calls = route_calls(accepted_calls, tables["experiments"])
    return routed_calls.select(
        "call_id", "event_ts", utc_date("event_ts").alias("call_date"), model_name
    )


def _get_latest_outcomes(calls: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each call's latest report as ``outcome``, and its latest on or before the call date as ``timely``."""
    on_time_report = when(
        utc_date("report.feedback_ts") <= col("call_date"), col("report")
    )
    grouped_by_call = calls.join(reports, "call_id", "left").groupBy(*calls.columns)
    return grouped_by_call.agg(
        F.max("report").alias("outcome"), F.max(on_time_report).alias("timely")
    )


def _compute_metric_deltas(outcomes: DataFrame, taken_back: bool = False) -> DataFrame:
    metric_exprs = {
        "calls": lit(1).cast("bigint"),
        "errors": (~col("outcome.success")).cast("bigint"),
        "conversions": (col("outcome.conversion_value") > 0).cast("bigint"),
        "total_revenue": col("outcome.conversion_value").cast(EXACT_DECIMAL_TYPE),
    }
    delta_cols = [
        (-expr if taken_back else expr).alias(name)
        for name, expr in metric_exprs.items()
    ]
    return outcomes.select(*MODEL_DAY_KEYS, *delta_cols)


def _compute_daily_metrics(
    totals: DataFrame, latest_calls: DataFrame, retraining_jobs: DataFrame
) -> DataFrame:
    averages = latest_calls.groupBy(*MODEL_DAY_KEYS).agg(
        F.round(avg("timely.accuracy_score"), SCORE_DECIMALS).alias("current_accuracy"),
        F.round(avg("timely.response_time_ms"), SCORE_DECIMALS).alias(
            "current_response_time"
        ),
    )
    job_counts = retraining_jobs.groupBy(
        utc_date("start_ts").alias("call_date"), "model_name"
    ).count()
    model_date_spine = (
        totals.select("call_date")
        .distinct()
        .withColumn("model_name", explode(lit(list(MODEL_NAMES))))
    )
    daily_totals = model_date_spine.join(totals, MODEL_DAY_KEYS, "left").withColumn(
        "total_revenue", col("total_revenue").cast("double")
    )
    metrics = (
        daily_totals.fillna(0)
        .join(averages, MODEL_DAY_KEYS, "left")
        .join(job_counts, MODEL_DAY_KEYS, "left")
    )
    is_degraded = (
        size(shortcomings(col("current_accuracy"), col("current_response_time"))) > 0
    )
    flagged_metrics = metrics.withColumn(
        "needs_retraining", is_degraded & isnull("count")
    ).drop("count")
    prior_days_window = (
        Window.partitionBy("model_name")
        .orderBy("call_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return flagged_metrics.withColumn(
        "release_no",
        (1 + count_if("needs_retraining").over(prior_days_window)).cast("int"),
    )


def track_call_outcomes(
    live_calls: DataFrame, call_feedback: DataFrame, tables: Tables, run: StreamRun
) -> LiveTable:
    """Maintain call outcomes along with each model's daily metrics and retraining flag.

    A call's outcome is its latest feedback report, whether the call or the report arrives first. For point-in-time
    correctness, the retraining flag uses only reports dated on or before the call date, taken from the model's
    latest twenty calls of the day that have one. Each micro-batch is reduced to the latest report per call and day
    before the shuffle, and upserts only the affected calls.
    """
    spark = tables.spark
    reports_table = run.table(live_calls, "reports")
    outcomes_table = run.table(live_calls, "outcomes", "call_id")
    totals_table, latest_calls_table, metrics_table = (
        run.table(live_calls, name)
        for name in ("totals", "latest_calls", "daily_figures")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped_reports = batch_df.dropna(subset="report").groupBy(
            "call_id", utc_date("report.feedback_ts").alias("day")
        )
        new_reports, new_calls = run_concurrently(
            spark,
            lambda: reports_table.upsert(
                grouped_reports.agg(F.max("report").alias("report")), batch_id
            ),
            lambda: materialize(
                _get_accepted_calls(batch_df.filter(isnull("report")), tables)
            ),
        )
        affected_ids = materialize(
            new_calls.select("call_id").union(new_reports.select("call_id")).distinct()
        )
        previous_outcomes = materialize(
            outcomes_table.read_before(
                batch_id,
                _get_latest_outcomes(new_calls, new_reports).schema,
                matching=affected_ids,
            )
        )
        affected_calls = new_calls.union(
            previous_outcomes.select(*new_calls.columns)
        ).distinct()
        affected_reports = reports_table.read_before(
            batch_id + 1, new_reports.schema, matching=affected_ids
        )
        updated_outcomes = outcomes_table.upsert(
            _get_latest_outcomes(affected_calls, affected_reports), batch_id
        )

        deltas = _compute_metric_deltas(updated_outcomes).union(
            _compute_metric_deltas(previous_outcomes, taken_back=True)
        )
        totals = deltas.union(
            totals_table.read_before(batch_id, deltas.schema)
        ).groupBy(*MODEL_DAY_KEYS)
        totals = totals.agg(
            *(F.sum(name).alias(name) for name in deltas.drop(*MODEL_DAY_KEYS).columns)
        )
        # A call never loses its on-time report, so a call evicted from the latest twenty can't re-enter them.
        unchanged_calls = latest_calls_table.read_before(
            batch_id, updated_outcomes.schema
        ).join(affected_ids, "call_id", "left_anti")
        candidate_calls = updated_outcomes.dropna(subset="timely").unionByName(
            unchanged_calls
        )
        latest_calls = top_per_group(
            candidate_calls,
            MODEL_DAY_KEYS,
            [desc("event_ts"), desc("call_id")],
            SPAN,
            "age",
        ).drop("age")
        stored_dfs = run_concurrently(
            spark,
            lambda: totals_table.replace(totals, batch_id),
            lambda: latest_calls_table.replace(latest_calls, batch_id),
        )
        metrics_table.replace(
            _compute_daily_metrics(*stored_dfs, tables["retraining_jobs"]), batch_id
        )

    feedback = call_feedback.select(
        "call_id", struct(*FEEDBACK_COLUMNS).alias("report")
    )
    return run.maintain(
        metrics_table,
        live_calls.unionByName(feedback, allowMissingColumns=True),
        process_batch,
    )
