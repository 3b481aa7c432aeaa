"""DuckDB SQL equivalents of the :mod:`recoloom.queries.monitoring` queries."""

_REQUESTS = """(
    SELECT DISTINCT *, epoch_us(event_ts) AS micros, CAST(NOT success AS INT) AS failed,
           CAST(conversion_value > 0 AS INT) AS converted
    FROM request_log
)"""
_SERVED = f"(SELECT * FROM {_REQUESTS} WHERE model_name IN ('cf', 'cb', 'hybrid'))"
_AS_OF = "(SELECT max(event_ts) FROM request_log)"
_MINUTE = "CAST(60000000 AS BIGINT)"
_GRADE = "CASE WHEN avg_response_time_ms > 100 THEN 'C' WHEN avg_response_time_ms > 50 THEN 'B' ELSE 'A' END"

_TRAFFIC_METRICS = """
    avg(response_time_ms) AS avg_response_time_ms, quantile_cont(response_time_ms, 0.95) AS p95_response_time_ms,
    avg(failed) AS error_rate, count(*) / 5 AS requests_per_minute, avg(converted) AS conversion_rate,
    sum(conversion_value) AS total_revenue
"""

_HINTS = """
    CASE WHEN (0.2 + 0.001 * requests_per_hour) / requests_per_hour > 0.01 THEN ['High cost per request'] ELSE [] END
    || CASE WHEN requests_per_hour < 20 THEN ['Low traffic'] ELSE [] END
    || CASE WHEN roi_ratio < 2 THEN ['Low ROI'] ELSE [] END
"""

REQUEST_LOGGING_JOB = f"""
SELECT log_id, event_ts, CAST(make_timestamp(micros) AS DATE) AS event_date, model_name, response_time_ms,
       NOT success AS is_error, coalesce(nullif(user_action, ''), 'no_action') AS user_action, conversion_value,
       conversion_value > 0 AS has_conversion, accuracy_score
FROM {_REQUESTS}
"""

MONITORING_DASHBOARD_JOB = f"""
SELECT max(event_ts) AS as_of, (SELECT count(*) FROM {_REQUESTS}) AS total_requests, count(*) AS recent_requests,
       {_TRAFFIC_METRICS}
FROM {_REQUESTS} WHERE event_ts >= {_AS_OF} - INTERVAL 5 MINUTE HAVING count(*) > 0
"""

COST_ANALYSIS_JOB = f"""
SELECT 12e0 * recent_requests AS requests_per_hour, 12 * total_revenue AS revenue_per_hour,
       0.2e0 AS hourly_container_cost, 0.001 * requests_per_hour AS hourly_request_cost,
       hourly_container_cost + hourly_request_cost AS cost_per_hour, 24 * cost_per_hour AS estimated_daily_cost,
       30 * estimated_daily_cost AS estimated_monthly_cost, revenue_per_hour / cost_per_hour AS roi_ratio,
       cost_per_hour / requests_per_hour AS cost_per_request, {_HINTS} AS hints
FROM ({MONITORING_DASHBOARD_JOB})
"""

DASHBOARD_HISTORY = f"""
WITH marks AS (
    SELECT unnest(range(midnight, midnight + 1440 * {_MINUTE}, 5 * {_MINUTE})) AS mark
    FROM (SELECT DISTINCT micros - micros % (1440 * {_MINUTE}) AS midnight FROM {_REQUESTS})
), taken AS (
    SELECT *, max(micros) OVER (PARTITION BY mark) < mark - 5 * {_MINUTE} AS used_fallback
    FROM marks JOIN {_REQUESTS} ON micros <= mark
    QUALIFY CASE WHEN used_fallback THEN row_number() OVER (PARTITION BY mark ORDER BY micros DESC, log_id DESC) <= 10
                 ELSE micros >= mark - 5 * {_MINUTE} END
), figures AS (
    SELECT make_timestamptz(mark) AS as_of, used_fallback, count(*) AS samples, {_TRAFFIC_METRICS},
           12 * total_revenue / (0.2 + 0.012 * samples) AS roi_ratio, 12e0 * samples AS requests_per_hour
    FROM taken GROUP BY mark, used_fallback
)
SELECT * EXCLUDE (requests_per_hour), {_HINTS} AS hints FROM figures
"""

STREAM_MODEL_WINDOW_METRICS = f"""
SELECT * EXCLUDE (p95_response_time_ms) FROM (
    SELECT model_name, make_timestamptz(first * {_MINUTE}) AS window_start,
           make_timestamptz((first + 5) * {_MINUTE}) AS window_end, count(*) AS requests, {_TRAFFIC_METRICS}
    FROM (SELECT *, micros // {_MINUTE} - unnest(range(5)) AS first FROM {_REQUESTS})
    GROUP BY model_name, first
)
"""

_LAST_TWENTY = f"""(
    FROM {_SERVED} QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY event_ts DESC, log_id DESC) <= 20
)"""

STREAM_MODEL_GRADES = f"""
SELECT model_name, CAST(count(*) AS INT) AS samples, min(event_ts) AS oldest_ts, max(event_ts) AS newest_ts,
       round(avg(response_time_ms), 9) AS avg_response_time_ms, avg(accuracy_score) AS avg_accuracy_score,
       {_GRADE} AS performance_grade
FROM {_LAST_TWENTY} GROUP BY model_name
"""

MODEL_PERFORMANCE_GRADES = f"""
SELECT model_name, total_requests, avg_response_time_ms, avg_accuracy_score, performance_grade
FROM ({STREAM_MODEL_GRADES})
JOIN (SELECT model_name, count(*) AS total_requests FROM {_SERVED} GROUP BY ALL) USING (model_name)
"""

MODEL_ROLLING_PERFORMANCE = f"""
SELECT *, {_GRADE} AS performance_grade,
       coalesce(avg_response_time_ms > 100 OR avg_accuracy_score < 0.8, false) AS degraded
FROM (
    SELECT log_id, model_name, event_ts, row_number() OVER span AS request_no,
           round(avg(response_time_ms) OVER span, 9) AS avg_response_time_ms,
           round(avg(accuracy_score) OVER span, 9) AS avg_accuracy_score
    FROM {_SERVED} WINDOW span AS (PARTITION BY model_name ORDER BY event_ts, log_id ROWS 19 PRECEDING)
)
"""

_LAST_RETRAINED = f"""(
    SELECT model_name, max(start_ts) AS retrained_ts FROM retraining_jobs WHERE start_ts <= {_AS_OF} GROUP BY ALL
)"""

RETRAINING_CHECK_JOB = f"""
SELECT *,
       CASE WHEN days_since_retrain > 0 AND current_accuracy < 0.8 THEN ['accuracy'] ELSE [] END
       || CASE WHEN days_since_retrain > 0 AND current_response_time > 100 THEN ['response_time'] ELSE [] END
           AS reasons,
       len(reasons) > 0 AS needs_retraining
FROM (
    SELECT model_name, current_accuracy, current_response_time,
           CAST(coalesce((epoch_us({_AS_OF}) - epoch_us(retrained_ts)) // (1440 * {_MINUTE}), 30) AS INT)
               AS days_since_retrain
    FROM (
        SELECT model_name, favg(accuracy_score) AS current_accuracy, favg(response_time_ms) AS current_response_time
        FROM {_LAST_TWENTY} GROUP BY model_name
    ) LEFT JOIN {_LAST_RETRAINED} USING (model_name)
)
"""

RETRAIN_FLAGGED_MODELS = f"""
SELECT model_name, coalesce(needs_retraining, false) AS retrained,
       CASE WHEN needs_retraining THEN 'retrain_' || model_name || '_' || epoch_us({_AS_OF}) // 1000000 END AS job_id,
       CASE WHEN needs_retraining THEN {_AS_OF} ELSE retrained_ts END AS last_retrained_ts
FROM (SELECT unnest(['cf', 'cb', 'hybrid']) AS model_name)
LEFT JOIN ({RETRAINING_CHECK_JOB}) USING (model_name)
LEFT JOIN {_LAST_RETRAINED} USING (model_name)
"""

HEALTH_SUMMARY_JOB = f"""
WITH state AS (
    SELECT *, (SELECT CAST(count(*) AS INT) FROM ({RETRAINING_CHECK_JOB}) WHERE needs_retraining) AS models_flagged,
           avg_response_time_ms > 100 AS slow, error_rate > 0.05 AS failing, roi_ratio < 2 AS wasteful
    FROM ({MONITORING_DASHBOARD_JOB}) POSITIONAL JOIN ({COST_ANALYSIS_JOB})
)
SELECT 100 - if(slow, 20, 0) - if(failing, 30, 0) - if(models_flagged > 0, 15, 0) - if(wasteful, 10, 0) AS health_score,
       CASE WHEN health_score >= 90 THEN 'excellent' WHEN health_score >= 75 THEN 'good'
            WHEN health_score >= 60 THEN 'fair' ELSE 'poor' END AS health_status,
       if(slow, ['High response times detected'], []) || if(failing, ['Elevated error rate'], [])
       || if(models_flagged > 0, [models_flagged || ' models need retraining'], [])
       || if(wasteful, ['Low ROI efficiency'], []) AS health_issues,
       models_flagged, total_requests, avg_response_time_ms, error_rate, conversion_rate,
       estimated_daily_cost, roi_ratio
FROM state
"""

_RULES = """(
    SELECT *, window_minutes * CAST(60000000 AS BIGINT) AS span,
           if(metric IN ('response_time', 'error_rate'), 1, -1) AS direction
    FROM alert_rules
    WHERE window_minutes > 0 AND metric IN ('response_time', 'error_rate', 'throughput', 'conversion_rate')
)"""

# One row per (request, rule) pair, with the value to average for the rule's metric.
_OBSERVATIONS = f"""(
    SELECT *, CASE metric WHEN 'response_time' THEN response_time_ms WHEN 'error_rate' THEN failed
                          WHEN 'conversion_rate' THEN converted END AS observed
    FROM (SELECT *, unnest((SELECT list(rules) FROM {_RULES} rules), recursive := true) FROM {_REQUESTS})
)"""

_SEVERITY_COLUMNS = """
    samples, current_value,
    CASE WHEN direction * current_value >= direction * critical_threshold THEN 'critical'
         WHEN direction * current_value >= direction * warning_threshold THEN 'warning' ELSE 'ok' END AS severity,
    CASE severity WHEN 'critical' THEN critical_threshold WHEN 'warning' THEN warning_threshold END AS threshold_value
"""

MONITORING_ALERT_JOB = f"""
SELECT metric, make_timestamptz(opens) AS window_start, make_timestamptz(opens + span) AS window_end, {_SEVERITY_COLUMNS}
FROM (
    SELECT metric, micros - micros % span AS opens, count(*) AS samples,
           coalesce(avg(observed), count(*) / any_value(window_minutes)) AS current_value
    FROM {_OBSERVATIONS} GROUP BY metric, opens
) JOIN {_RULES} USING (metric)
WHERE samples >= min_samples
"""

RECENT_ALERTS = f"""
SELECT *, count(*) FILTER (severity = 'critical') OVER () AS critical_count,
       count(*) FILTER (severity = 'warning') OVER () AS warning_count
FROM (
    SELECT CAST(row_number() OVER (ORDER BY window_end DESC, metric) AS INT) AS alert_no, window_end, metric, severity,
           current_value, threshold_value, count(*) OVER () AS total_alerts
    FROM ({MONITORING_ALERT_JOB}) WHERE severity <> 'ok' QUALIFY alert_no <= 20
)
"""

SLIDING_WINDOW_ALERTS = f"""
SELECT metric, make_timestamptz(opens) AS window_start, make_timestamptz(opens + span) AS window_end, {_SEVERITY_COLUMNS}
FROM (
    SELECT metric, opens, count(*) AS samples,
           round(coalesce(avg(observed), count(*) / any_value(window_minutes)), 9) AS current_value
    FROM (SELECT *, (micros // {_MINUTE} - unnest(range(window_minutes))) * {_MINUTE} AS opens FROM {_OBSERVATIONS})
    GROUP BY metric, opens
) JOIN {_RULES} USING (metric)
WHERE samples >= min_samples AND severity <> 'ok'
"""

TRAILING_REQUEST_ALERTS = f"""
SELECT log_id, metric, event_ts, {_SEVERITY_COLUMNS}
FROM (
    SELECT *, count(*) OVER past AS samples,
           round(coalesce(avg(observed) OVER past, count(*) OVER past / window_minutes), 9) AS current_value
    FROM {_OBSERVATIONS} WINDOW past AS (PARTITION BY metric ORDER BY micros RANGE span PRECEDING)
)
WHERE samples >= min_samples AND severity <> 'ok'
"""
