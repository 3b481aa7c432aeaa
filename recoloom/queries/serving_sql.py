"""DuckDB SQL equivalents of the :mod:`recoloom.queries.serving` queries that do not require a trained model."""

from recoloom.queries.common_sql import ACCOUNTS, CATALOG, COLD_START_USERS
from recoloom.queries.experiments_sql import EXPERIMENT_CONFIG_VALIDATION
from recoloom.queries.features_sql import ITEM_POPULARITY_FEATURES

CATEGORY_AFFINITY_RECOMMENDATIONS = f"""
WITH scored AS (
    SELECT product_id, category, coalesce(popularity_score, 0) AS popularity_score
    FROM {CATALOG} LEFT JOIN ({ITEM_POPULARITY_FEATURES}) USING (product_id)
), favourites AS (
    SELECT user_id, category FROM interactions JOIN scored USING (product_id) JOIN {ACCOUNTS} USING (user_id)
    WHERE category IS NOT NULL GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) <= 3
), candidates AS (
    SELECT user_id, scored.*, false AS cold_start
    FROM favourites JOIN scored USING (category) ANTI JOIN interactions USING (user_id, product_id)
    UNION ALL
    SELECT unnest((SELECT list(user_id) FROM {COLD_START_USERS})), *, true FROM scored
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY popularity_score DESC, product_id) AS INT) AS rec_rank,
       * EXCLUDE (user_id)
FROM candidates QUALIFY rec_rank <= 5
"""

REQUEST_VALIDATION = f"""
WITH calls AS (
    SELECT DISTINCT call_id, endpoint, endpoint = 'ab_test' AS ab,
           CASE WHEN json_valid(payload) THEN payload END AS body
    FROM api_requests
), typed AS (
    SELECT *, coalesce(
        json_type(body, '$.user_id') = 'VARCHAR'
        AND coalesce(json_type(body, '$.num_recommendations'), 'UBIGINT') = 'UBIGINT'
        AND try_cast(coalesce(body ->> '$.num_recommendations', '5') AS INT) BETWEEN 1 AND 20
        AND CASE WHEN ab THEN json_type(body, '$.experiment_id')
                 ELSE coalesce(json_type(body, '$.model_type'), 'VARCHAR') END = 'VARCHAR',
        false
    ) AS well_formed
    FROM calls
), filled AS (
    SELECT call_id, endpoint,
           CASE WHEN well_formed THEN body ->> '$.user_id' END AS user_id,
           CASE WHEN well_formed THEN CAST(coalesce(body ->> '$.num_recommendations', '5') AS INT) END
               AS num_recommendations,
           CASE WHEN well_formed AND NOT ab THEN coalesce(body ->> '$.model_type', 'hybrid') END AS model_type,
           CASE WHEN well_formed AND ab THEN body ->> '$.experiment_id' END AS experiment_id
    FROM typed
)
SELECT call_id, endpoint,
       CASE WHEN user_id IS NULL THEN 422 WHEN endpoint = 'ab_test' THEN 200 WHEN user_id NOT IN {ACCOUNTS} THEN 404
            WHEN model_type NOT IN ('cf', 'cb', 'hybrid') THEN 400 ELSE 200 END AS status,
       * EXCLUDE (call_id, endpoint)
FROM filled
"""

SERVING_FEEDBACK_JOB = f"""
WITH api_requests AS (FROM live_calls), accepted AS (
    SELECT call_id, event_ts, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS call_date,
           CAST('0x' || left(md5(user_id), 8) AS BIGINT) % 10000 AS bucket,
           coalesce(model_type, CASE WHEN bucket < cf_traffic * 10000 THEN 'cf'
                                     WHEN bucket < cf_traffic * 10000 + cb_traffic * 10000 THEN 'cb'
                                     ELSE 'hybrid' END) AS model_name
    FROM ({REQUEST_VALIDATION}) JOIN (SELECT DISTINCT call_id, event_ts FROM live_calls) USING (call_id)
    LEFT JOIN (FROM experiments JOIN ({EXPERIMENT_CONFIG_VALIDATION}) USING (experiment_id) WHERE is_valid)
        USING (experiment_id)
    WHERE status = 200
), totals AS (
    SELECT call_date, model_name, count(*) AS calls, count(*) FILTER (NOT success) AS errors,
           count(*) FILTER (conversion_value > 0) AS conversions, sum(conversion_value) AS total_revenue
    FROM (
        FROM accepted LEFT JOIN call_feedback USING (call_id)
        QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY feedback_ts DESC, feedback_id DESC) = 1
    ) GROUP BY ALL
), timely AS (
    FROM accepted JOIN call_feedback USING (call_id) WHERE CAST(feedback_ts AT TIME ZONE 'UTC' AS DATE) <= call_date
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY feedback_ts DESC, feedback_id DESC) = 1
), means AS (
    SELECT call_date, model_name, round(avg(accuracy_score), 9) AS current_accuracy,
           round(avg(response_time_ms), 9) AS current_response_time
    FROM (
        FROM timely
        QUALIFY row_number() OVER (PARTITION BY call_date, model_name ORDER BY event_ts DESC, call_id DESC) <= 20
    ) GROUP BY ALL
), started AS (
    SELECT CAST(start_ts AT TIME ZONE 'UTC' AS DATE) AS call_date, model_name, count(*) AS jobs
    FROM retraining_jobs GROUP BY ALL
)
SELECT call_date, model_name, coalesce(calls, 0) AS calls, coalesce(errors, 0) AS errors,
       coalesce(conversions, 0) AS conversions, coalesce(total_revenue, 0) AS total_revenue,
       current_accuracy, current_response_time,
       coalesce(current_accuracy < 0.8 OR current_response_time > 100, false) AND jobs IS NULL AS needs_retraining,
       CAST(1 + count(*) FILTER (needs_retraining) OVER earlier_days AS INT) AS release_no
FROM (SELECT DISTINCT call_date, unnest(['cf', 'cb', 'hybrid']) AS model_name FROM accepted)
LEFT JOIN totals USING (call_date, model_name) LEFT JOIN means USING (call_date, model_name)
LEFT JOIN started USING (call_date, model_name)
WINDOW earlier_days AS (PARTITION BY model_name ORDER BY call_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
