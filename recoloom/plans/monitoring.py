"""Service dashboard, cost and health metrics computed from the request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    format_string,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from recoloom.functions.arithmetic import floor_div
from recoloom.functions.bands import bucketize_exclusive, matching_labels
from recoloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    utc_date,
)
from recoloom.functions.sketches import approx_quantile
from recoloom.operators.copies import deduplicate_by_key
from recoloom.operators.lineage import materialize
from recoloom.operators.ordered import exact_percentiles, running_totals
from recoloom.operators.ranking import top_per_group
from recoloom.plans.experiments import action_label

DASHBOARD_MINUTES = 5
FALLBACK_REQUESTS = 10

# The dashboard history has one snapshot per interval, indexed by the "mark" column.
SNAPSHOT_INTERVAL = DASHBOARD_MINUTES * MINUTE
SNAPSHOTS_PER_DAY = DAY // SNAPSHOT_INTERVAL

# Serving cost model: an hourly cost per container plus a cost per request.
CONTAINERS = 2
CONTAINER_COST_PER_HOUR = 0.10
COST_PER_REQUEST = 0.001

# Service health thresholds.
MAX_RESPONSE_TIME_MS = 100
MAX_ERROR_RATE = 0.05
MAX_COST_PER_REQUEST = 0.01
MIN_REQUESTS_PER_HOUR = 20
MIN_ROI = 2

METRIC_COLUMNS = ("response_time_ms", "success", "conversion_value")
SUM_COLUMNS = ("requests", "latency", "errors", "conversions", "revenue")


def deduplicate_requests(request_log: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming request log."""
    # Duplicates share a timestamp, and including it in the key lets the watermark evict old streaming state.
    return deduplicate_by_key(request_log, ["log_id", "event_ts"])


def newest_first() -> list[Column]:
    """Return sort keys that order requests newest first, breaking ties by ``log_id``."""
    return [desc("event_ts"), desc("log_id")]


def monitoring_records(requests: DataFrame) -> DataFrame:
    """Project requests to the monitoring table schema."""
    return requests.select(
        "log_id",
        "event_ts",
        utc_date("event_ts").alias("event_date"),
        "model_name",
        "response_time_ms",
        (~col("success")).alias("is_error"),
        action_label(col("user_action")).alias("user_action"),
        "conversion_value",
        (col("conversion_value") > 0).alias("has_conversion"),
        "accuracy_score",
    )


def with_additive_metrics(requests: DataFrame) -> DataFrame:
    """Add the per-request values of :data:`SUM_COLUMNS`, to be summed per window."""
    conversion_value = col("conversion_value")
    metrics = (
        lit(1),
        col("response_time_ms"),
        (~col("success")).cast("int"),
        (conversion_value > 0).cast("int"),
        conversion_value,
    )
    return requests.withColumns(dict(zip(SUM_COLUMNS, metrics)))


def sum_by_window(request_metrics: DataFrame, *window_cols: Column | str) -> DataFrame:
    """Sum :data:`SUM_COLUMNS`, grouped by ``window_cols``."""
    return request_metrics.groupBy(*window_cols).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def traffic_metrics() -> list[Column]:
    """Derive a dashboard window's traffic metrics from its aggregated :data:`SUM_COLUMNS`."""
    request_count = col("requests")
    return [
        request_count,
        (col("latency") / request_count).alias("avg_response_time_ms"),
        (col("errors") / request_count).alias("error_rate"),
        (request_count / DASHBOARD_MINUTES).alias("requests_per_minute"),
        (col("conversions") / request_count).alias("conversion_rate"),
        col("revenue").alias("total_revenue"),
    ]


def dashboards(requests: DataFrame, window_cols: Sequence[str]) -> DataFrame:
    """Compute :func:`traffic_metrics` and exact p95 latency, grouped by ``window_cols``."""
    aggregates = exact_percentiles(
        with_additive_metrics(requests),
        window_cols,
        "response_time_ms",
        {"p95_response_time_ms": 0.95},
        SUM_COLUMNS,
    )
    request_count, avg_latency, *other_metrics = traffic_metrics()
    return aggregates.select(
        *window_cols, request_count, avg_latency, "p95_response_time_ms", *other_metrics
    )


def latest_time(request_log: DataFrame) -> Column:
    """Return the latest ``event_ts`` as a literal to enable predicate pushdown, or null if the log is empty."""
    (micros,) = request_log.agg(unix_micros(F.max("event_ts"))).first()
    return timestamp_micros(lit(micros).cast("bigint"))


def recent_requests(request_log: DataFrame, as_of: Column) -> DataFrame:
    """Return the deduplicated requests in the dashboard window ending at ``as_of``, with an ``as_of`` column."""
    window_start = timestamp_micros(unix_micros(as_of) - DASHBOARD_MINUTES * MINUTE)
    return deduplicate_requests(
        request_log.filter(col("event_ts").between(window_start, as_of))
    ).withColumn("as_of", as_of)


def current_traffic(request_log: DataFrame, as_of: Column) -> DataFrame:
    """Return one row of :func:`traffic_metrics` at ``as_of``, or no rows if the window is empty."""
    return sum_by_window(
        with_additive_metrics(recent_requests(request_log, as_of)), "as_of"
    ).select(*traffic_metrics())


def total_requests(request_log: DataFrame) -> Column:
    """Return the distinct request count of the whole log as a scalar subquery."""
    return request_log.agg(count_distinct("log_id")).scalar().alias("total_requests")


def current_dashboard(request_log: DataFrame, as_of: Column) -> DataFrame:
    """Return a one-row dashboard snapshot at ``as_of``, or no rows if the window is empty."""
    snapshot = dashboards(
        recent_requests(request_log, as_of), ["as_of"]
    ).withColumnRenamed("requests", "recent_requests")
    return snapshot.select("as_of", total_requests(request_log), *snapshot.columns[1:])


def cost_metrics() -> dict[str, Column]:
    """Extrapolate hourly cost, ROI and hints from a dashboard window's ``requests`` and ``total_revenue``."""
    windows_per_hour = 60 / DASHBOARD_MINUTES
    hourly_requests = windows_per_hour * col("requests")
    hourly_revenue = windows_per_hour * col("total_revenue")
    container_cost = lit(CONTAINERS * CONTAINER_COST_PER_HOUR)
    request_cost = COST_PER_REQUEST * hourly_requests
    hourly_cost = container_cost + request_cost
    roi = hourly_revenue / hourly_cost
    cost_per_request = hourly_cost / greatest(hourly_requests, lit(1.0))
    return {
        "requests_per_hour": hourly_requests,
        "revenue_per_hour": hourly_revenue,
        "hourly_container_cost": container_cost,
        "hourly_request_cost": request_cost,
        "cost_per_hour": hourly_cost,
        "estimated_daily_cost": 24 * hourly_cost,
        "estimated_monthly_cost": 30 * (24 * hourly_cost),
        "roi_ratio": roi,
        "cost_per_request": cost_per_request,
        "hints": matching_labels(
            (cost_per_request > MAX_COST_PER_REQUEST, "High cost per request"),
            (hourly_requests < MIN_REQUESTS_PER_HOUR, "Low traffic"),
            (roi < MIN_ROI, "Low ROI"),
        ),
    }


def cost_analysis(traffic: DataFrame) -> DataFrame:
    """Compute :func:`cost_metrics` from the output of :func:`current_traffic`."""
    return traffic.select(
        *(metric.alias(name) for name, metric in cost_metrics().items())
    )


def health_summary(
    request_log: DataFrame,
    retraining_flags: DataFrame,
    as_of: Column,
    total_count: Column,
) -> DataFrame:
    """Score health out of 100 and list the issues penalized: high latency, errors, flagged models and low ROI.

    Only the dashboard window is read from the log; ``total_count`` is the request count for the whole log.
    """
    flagged_count = retraining_flags.agg(
        count_if("needs_retraining").cast("int")
    ).scalar()
    metrics = current_traffic(request_log, as_of).withColumns(
        {"models_flagged": flagged_count, **cost_metrics()}
    )
    health_checks = [
        (
            col("avg_response_time_ms") > MAX_RESPONSE_TIME_MS,
            20,
            "High response times detected",
        ),
        (col("error_rate") > MAX_ERROR_RATE, 30, "Elevated error rate"),
        (
            col("models_flagged") > 0,
            15,
            format_string("%d models need retraining", "models_flagged"),
        ),
        (col("roi_ratio") < MIN_ROI, 10, "Low ROI efficiency"),
    ]
    score = 100 - sum(
        condition.cast("int") * penalty for condition, penalty, _ in health_checks
    )
    return metrics.select(
        score.alias("health_score"),
        bucketize_exclusive(
            score, [(60, "poor"), (75, "fair"), (90, "good")], "excellent"
        ).alias("health_status"),
        matching_labels(
            *((condition, message) for condition, _, message in health_checks)
        ).alias("health_issues"),
        "models_flagged",
        total_count.alias("total_requests"),
        "avg_response_time_ms",
        "error_rate",
        "conversion_rate",
        "estimated_daily_cost",
        "roi_ratio",
    )


def dashboard_history(requests: DataFrame) -> DataFrame:
    """Build dashboard snapshots, including ROI, at five-minute intervals for each day with traffic.

    A snapshot with an empty window falls back to the last :data:`FALLBACK_REQUESTS` requests before it.
    """
    next_snapshot = floor_div(
        unix_micros("event_ts") + (SNAPSHOT_INTERVAL - 1), SNAPSHOT_INTERVAL
    )
    requests = materialize(
        requests.select(
            "log_id", "event_ts", *METRIC_COLUMNS, next_snapshot.alias("mark")
        )
    )
    # The fallback only needs each window's latest requests. Group by day too, as a window ending at midnight spans two.
    with_day = requests.withColumn(
        "midnight", period_index("event_ts", DAY) * SNAPSHOTS_PER_DAY
    )
    latest_requests = materialize(
        top_per_group(
            with_day, ["mark", "midnight"], newest_first(), FALLBACK_REQUESTS, "age"
        )
    )
    day_snapshots = sequence("midnight", col("midnight") + (SNAPSHOTS_PER_DAY - 1))
    snapshots = (
        latest_requests.select("midnight")
        .distinct()
        .select(explode(day_snapshots).alias("mark"))
    )

    fallback = _last_requests_before(
        snapshots.join(_assign_to_snapshots(latest_requests), "mark", "left_anti"),
        latest_requests,
    )
    windowed = _assign_to_snapshots(requests).withColumn("used_fallback", lit(False))
    history = dashboards(
        windowed.union(fallback.withColumn("used_fallback", lit(True))),
        ["mark", "used_fallback"],
    )
    cost_cols = cost_metrics()
    return (
        history.join(snapshots, "mark", "left_semi")
        .select(
            period_start(col("mark"), SNAPSHOT_INTERVAL).alias("as_of"),
            *history.columns[1:]
        )
        .withColumns({name: cost_cols[name] for name in ("roi_ratio", "hints")})
        .withColumnRenamed("requests", "samples")
    )


def _assign_to_snapshots(requests: DataFrame) -> DataFrame:
    """Assign requests to snapshots. Window bounds are inclusive, so a request on a boundary counts in both windows."""
    return requests.select(
        explode(
            sequence("mark", period_index("event_ts", SNAPSHOT_INTERVAL) + 1)
        ).alias("mark"),
        *METRIC_COLUMNS
    )


def _last_requests_before(snapshots: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the last :data:`FALLBACK_REQUESTS` requests before each snapshot by joining on a running request count."""
    timeline = requests.withColumn("requests", lit(1)).unionByName(
        snapshots.withColumn("requests", lit(0)), allowMissingColumns=True
    )
    running_counts = running_totals(
        timeline, [], ["mark", "event_ts", "log_id"], ["requests"]
    )
    request_number = col("requests_so_far")
    lookup_keys = running_counts.filter(col("requests") == 0).select(
        "mark",
        explode(
            sequence(request_number - (FALLBACK_REQUESTS - 1), request_number)
        ).alias("number"),
    )
    numbered_requests = running_counts.filter(col("requests") == 1).select(
        request_number.alias("number"), *METRIC_COLUMNS
    )
    return lookup_keys.join(numbered_requests, "number").select("mark", *METRIC_COLUMNS)


def estimated_hourly_latency(requests: DataFrame) -> DataFrame:
    """Compute request count, mean latency and approximate p95 latency per model and UTC hour."""
    return requests.groupBy(
        "model_name",
        period_start(period_index("event_ts", HOUR), HOUR).alias("hour_start"),
    ).agg(
        count("*").alias("requests"),
        avg("response_time_ms").alias("avg_response_time_ms"),
        approx_quantile("response_time_ms", 0.95).alias("approx_p95_ms"),
    )
