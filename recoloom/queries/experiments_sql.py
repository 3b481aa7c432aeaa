"""DuckDB SQL equivalents of the :mod:`recoloom.queries.experiments` queries that need no statistical distribution."""

from recoloom.queries.common_sql import ACCOUNTS

_TRACKED = """(
    SELECT DISTINCT * FROM experiment_events SEMI JOIN experiments USING (experiment_id)
    WHERE model_name IN ('cf', 'cb', 'hybrid')
)"""

EXPERIMENT_CONFIG_VALIDATION = """
SELECT experiment_id, cf_traffic + cb_traffic + hybrid_traffic AS total_traffic,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 86400e6 AS duration_days,
       CASE WHEN least(cf_traffic, cb_traffic, hybrid_traffic) < 0
              OR greatest(cf_traffic, cb_traffic, hybrid_traffic) > 1 THEN ['traffic_range'] ELSE [] END
       || CASE WHEN abs(total_traffic - 1) > 0.01 THEN ['traffic_sum'] ELSE [] END
       || CASE WHEN duration_days NOT BETWEEN 1 AND 30 THEN ['duration'] ELSE [] END AS problems,
       len(problems) = 0 AS is_valid
FROM experiments
"""

EXPERIMENT_LISTING = f"""
SELECT experiment_id, experiment_name, start_ts, cf_traffic, cb_traffic, hybrid_traffic,
       count(request_id) AS total_events
FROM experiments LEFT JOIN {_TRACKED} USING (experiment_id) GROUP BY ALL
"""

EXPERIMENT_USER_ASSIGNMENT = f"""
SELECT experiment_id, user_id, CAST(CAST('0x' || left(md5(user_id), 8) AS BIGINT) % 10000 AS INT) AS bucket,
       CASE WHEN bucket < cf_traffic * 10000 THEN 'cf'
            WHEN bucket < cf_traffic * 10000 + cb_traffic * 10000 THEN 'cb' ELSE 'hybrid' END AS assigned_model
FROM (
    SELECT *, unnest((SELECT list(user_id) FROM {ACCOUNTS})) AS user_id
    FROM experiments JOIN ({EXPERIMENT_CONFIG_VALIDATION}) USING (experiment_id) WHERE is_valid
)
"""

EXPERIMENT_TRACKING_JOB = f"""
SELECT request_id, experiment_id, event_ts, user_id, model_name, response_time_ms, user_action,
       coalesce(clicked_items, []) AS clicked_items, coalesce(conversion_value, 0) AS conversion_value
FROM {_TRACKED} LEFT JOIN (
    SELECT * FROM experiment_actions
    QUALIFY row_number() OVER (PARTITION BY experiment_id, request_id ORDER BY action_ts DESC, action_id DESC) = 1
) USING (experiment_id, request_id)
"""

EXPERIMENT_ATTRIBUTION = f"""
SELECT request_id, experiment_id, event_ts, user_id, model_name, response_time_ms, num_recommendations,
       coalesce(nullif(outcomes.user_action, ''), 'no_action') AS user_action,
       CAST(len(clicked_items) AS INT) AS clicked_items_count, conversion_value,
       outcomes.user_action IS NOT DISTINCT FROM 'click' AS has_click,
       outcomes.user_action IS NOT DISTINCT FROM 'purchase' AS has_purchase
FROM ({EXPERIMENT_TRACKING_JOB}) outcomes
JOIN (SELECT request_id, CAST(len(recommendations) AS INT) AS num_recommendations FROM {_TRACKED}) USING (request_id)
"""

EXPERIMENT_FIRST_EVENTS = f"""
SELECT experiment_id,
       CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY event_ts, request_id) AS INT) AS event_no,
       request_id, event_ts, user_id, model_name, response_time_ms, user_action, conversion_value
FROM ({EXPERIMENT_ATTRIBUTION}) QUALIFY event_no <= 10
"""

EXPERIMENT_VARIANT_METRICS = f"""
SELECT experiment_id, model_name, count(*) AS total_requests, avg(response_time_ms) AS avg_response_time_ms,
       quantile_cont(response_time_ms, 0.95) AS p95_response_time_ms,
       avg(CAST(has_click AS INT)) AS click_through_rate, avg(CAST(has_purchase AS INT)) AS conversion_rate,
       avg(conversion_value) AS avg_conversion_value, sum(conversion_value) AS total_revenue,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY experiment_id) AS traffic_percentage
FROM ({EXPERIMENT_ATTRIBUTION}) GROUP BY experiment_id, model_name
"""

STREAM_EXPERIMENT_METRICS = f"""
SELECT experiment_id, model_name, count(*) AS total_requests, avg(response_time_ms) AS avg_response_time_ms,
       count(*) FILTER (has_click) AS click_count, count(*) FILTER (has_purchase) AS purchase_count,
       click_count / total_requests AS click_through_rate, purchase_count / total_requests AS conversion_rate,
       sum(conversion_value) AS total_revenue
FROM ({EXPERIMENT_ATTRIBUTION}) GROUP BY experiment_id, model_name
"""

EXPERIMENT_ALLOCATION_AUDIT = f"""
WITH variants AS (
    SELECT experiment_id, unnest(['cf', 'cb', 'hybrid']) AS model_name,
           unnest([cf_traffic, cb_traffic, hybrid_traffic]) AS configured_share
    FROM experiments
), served AS (
    SELECT *, count(DISTINCT model_name) OVER (PARTITION BY experiment_id, user_id) > 1 AS switched FROM {_TRACKED}
)
SELECT experiment_id, model_name, configured_share, count(request_id) AS event_count,
       count(request_id) / nullif(sum(count(request_id)) OVER (PARTITION BY experiment_id), 0) AS observed_share,
       count(DISTINCT user_id) AS user_count, count(DISTINCT user_id) FILTER (switched) AS switched_users
FROM variants LEFT JOIN served USING (experiment_id, model_name)
GROUP BY experiment_id, model_name, configured_share
"""

STREAM_ACTION_ATTRIBUTION = f"""
SELECT e.request_id, e.experiment_id, model_name, event_ts,
       count(action_id) OVER (PARTITION BY e.request_id) AS action_count,
       coalesce(nullif(user_action, ''), 'no_action') AS user_action, action_ts,
       coalesce(conversion_value, 0) AS conversion_value
FROM {_TRACKED} e LEFT JOIN (SELECT DISTINCT * FROM experiment_actions) a
    ON a.experiment_id = e.experiment_id AND a.request_id = e.request_id
    AND action_ts BETWEEN event_ts AND event_ts + INTERVAL 60 MINUTE
QUALIFY row_number() OVER (PARTITION BY e.request_id ORDER BY action_ts DESC, action_id DESC) = 1
"""

SERVED_PRODUCT_PERFORMANCE = f"""
WITH shown AS (
    SELECT experiment_id, request_id, model_name, user_id, entry.product_id AS product_id, min(place) AS place
    FROM (SELECT *, unnest(recommendations) AS entry, generate_subscripts(recommendations, 1) AS place FROM {_TRACKED})
    WHERE entry.product_id IS NOT NULL GROUP BY ALL
), chosen AS (
    SELECT DISTINCT experiment_id, request_id, user_action, unnest(clicked_items) AS product_id
    FROM (
        FROM experiment_actions
        QUALIFY row_number() OVER (PARTITION BY experiment_id, request_id ORDER BY action_ts DESC, action_id DESC) = 1
    )
)
SELECT model_name, product_id, count(*) AS impressions, count(DISTINCT user_id) AS users_reached,
       avg(place) AS avg_position, count(*) FILTER (user_action = 'click') AS clicks,
       count(*) FILTER (user_action = 'purchase') AS purchases,
       clicks / impressions AS click_through_rate, purchases / impressions AS conversion_rate
FROM shown LEFT JOIN chosen USING (experiment_id, request_id, product_id) GROUP BY model_name, product_id
"""
