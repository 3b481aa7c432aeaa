"""DuckDB SQL equivalents of the :mod:`recoloom.queries.features` queries."""

from recoloom.queries.common_sql import (
    ACCOUNTS,
    ACTIVE_USERS,
    CATALOG,
    COMPLETE_INTERACTIONS,
    TOP_BRANDS,
    WEIGHT,
)

_PAIR_METRICS = f"""
    sum({WEIGHT}) AS interaction_score, count(*) AS interaction_count, max(event_ts) AS last_interaction,
    list_sort(list_distinct(list(interaction_type))) AS interaction_types
"""

USER_ITEM_MATRIX = f"SELECT user_id, product_id, {_PAIR_METRICS} FROM {COMPLETE_INTERACTIONS} GROUP BY ALL"

USER_BEHAVIOR_FEATURES = """
SELECT user_id, count(*) AS total_interactions,
       count(DISTINCT product_id) AS unique_products_interacted,
       count(DISTINCT product_category) AS unique_categories_interacted,
       avg(product_price) AS avg_price_interacted,
       count(*) FILTER (interaction_type = 'purchase') AS total_purchases,
       count(*) FILTER (interaction_type = 'view') AS total_views,
       count(*) FILTER (interaction_type = 'like') AS total_likes,
       min(event_ts) AS first_activity, max(event_ts) AS last_activity,
       CASE WHEN count(*) >= 50 THEN 'high' WHEN count(*) >= 20 THEN 'medium' ELSE 'low' END AS activity_level,
       total_purchases / total_interactions AS purchase_conversion_rate
FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id
"""

ITEM_POPULARITY_FEATURES = """
SELECT product_id, count(*) AS total_interactions, count(DISTINCT user_id) AS unique_users_interacted,
       avg(rating) AS avg_user_rating, count(rating) AS rating_count,
       count(*) FILTER (interaction_type = 'purchase') AS total_purchases,
       count(*) FILTER (interaction_type = 'view') AS total_views,
       max(event_ts) AS last_interaction,
       (3 * total_interactions + 4 * unique_users_interacted + 3 * total_purchases) / 10 AS popularity_score,
       total_purchases / total_interactions AS item_conversion_rate
FROM interactions WHERE product_id IS NOT NULL GROUP BY product_id
"""

STREAM_ITEM_POPULARITY = f"""
SELECT product_id, total_interactions, unique_users_interacted, total_purchases, popularity_score, last_interaction
FROM ({ITEM_POPULARITY_FEATURES})
"""

USER_SEGMENTS = f"""
SELECT user_id, n AS interaction_count,
       CASE WHEN n < 5 THEN 'cold_start' WHEN n < 15 THEN 'sparse' WHEN n < 30 THEN 'moderate' ELSE 'active' END
           AS segment,
       CASE WHEN n < 5 THEN 2 WHEN n < 15 THEN 4 WHEN n < 30 THEN 6 ELSE 7 END / 10 AS cf_weight,
       1 - cf_weight AS cb_weight,
       CASE WHEN n < 5 THEN 4 WHEN n < 10 THEN 6 ELSE 7 END / 10 AS serving_cf_weight,
       1 - serving_cf_weight AS serving_cb_weight
FROM (SELECT a.user_id, count(i.user_id) AS n FROM {ACCOUNTS} a LEFT JOIN interactions i USING (user_id) GROUP BY ALL)
"""

USER_ANALYTICS = f"""
WITH known AS (SELECT user_id, category, brand FROM interactions JOIN {CATALOG} USING (product_id)),
categories AS (
    SELECT user_id, list({{'label': category, 'n': n}} ORDER BY n DESC, category) AS tally
    FROM (SELECT user_id, category, count(*) AS n FROM known WHERE category IS NOT NULL GROUP BY ALL) GROUP BY ALL
), brands AS (
    SELECT user_id, list({{'label': brand, 'n': n}} ORDER BY n DESC, brand) AS tally
    FROM (SELECT user_id, brand, count(*) AS n FROM known WHERE brand IS NOT NULL GROUP BY ALL) GROUP BY ALL
), totals AS (
    SELECT u.user_id, count(i.user_id) AS n, max(event_ts) AS last_interaction
    FROM ({ACCOUNTS} UNION {ACTIVE_USERS}) u LEFT JOIN interactions i USING (user_id) GROUP BY ALL
)
SELECT user_id, n AS total_interactions, coalesce(categories.tally, []) AS categories,
       coalesce(brands.tally, []) AS brands,
       CASE WHEN n = 0 THEN 'cold_start' WHEN n < 5 THEN 'content_based_heavy' WHEN n < 10 THEN 'balanced_hybrid'
            ELSE 'collaborative_heavy' END AS recommendation_strategy,
       last_interaction
FROM totals LEFT JOIN categories USING (user_id) LEFT JOIN brands USING (user_id)
"""

STREAM_USER_FEATURES = f"""
SELECT user_id, total_interactions, last_interaction, [entry.label FOR entry IN categories[:3]] AS top_categories,
       recommendation_strategy,
       CASE WHEN total_interactions < 5 THEN 4 WHEN total_interactions < 10 THEN 6 ELSE 7 END / 10 AS cf_weight
FROM ({USER_ANALYTICS}) WHERE total_interactions > 0
"""

PRODUCT_CONTENT_FEATURES = f"""
SELECT product_id, category, brand,
       'category_' || replace(lower(category), ' ', '_') AS category_column,
       CASE WHEN brand IN {TOP_BRANDS} THEN 'brand_' || replace(lower(brand), ' ', '_') END AS brand_column,
       CASE WHEN price < 100 THEN 'budget' WHEN price < 500 THEN 'mid_range' WHEN price < 1000 THEN 'premium'
            ELSE 'luxury' END AS price_range,
       (price - min(price) OVER ()) / nullif(max(price) OVER () - min(price) OVER (), 0) AS price_normalized,
       rating / 5 AS rating_normalized
FROM {CATALOG}
"""

USER_CONTENT_PREFERENCES = f"""
WITH shown AS (SELECT coalesce(list_sort(list_distinct(list(product_category))), []) AS names FROM interactions),
histories AS (
    SELECT user_id, list(product_category) AS touched, avg(price) AS avg_preferred_price,
           min(price) AS min_preferred_price, max(price) AS max_preferred_price,
           stddev_samp(price) AS price_preference_std
    FROM interactions LEFT JOIN {CATALOG} USING (product_id) WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, [len([t FOR t IN touched IF t = name]) / len(touched) FOR name IN names] AS category_shares,
       * EXCLUDE (user_id, touched, names)
FROM (SELECT *, (SELECT names FROM shown) AS names FROM histories)
"""

CF_TRAINING_DATA = f"""
SELECT user_id, product_id, interaction_score, interaction_count, activity_level, purchase_conversion_rate,
       popularity_score, item_conversion_rate
FROM ({USER_ITEM_MATRIX})
JOIN ({USER_BEHAVIOR_FEATURES}) USING (user_id)
JOIN ({ITEM_POPULARITY_FEATURES}) USING (product_id)
"""

CB_TRAINING_DATA = f"""
SELECT user_id, product_id, category, brand, price_range, price_normalized, rating_normalized,
       tastes.* EXCLUDE (user_id), interaction_score
FROM ({USER_ITEM_MATRIX})
LEFT JOIN ({PRODUCT_CONTENT_FEATURES}) USING (product_id)
JOIN ({USER_CONTENT_PREFERENCES}) tastes USING (user_id)
"""

INTERACTION_DROP_INGEST = r"""
WITH split AS (
    SELECT DISTINCT line_id, drop_date,
           [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM interaction_drops
    WHERE raw_line <> 'user_id,product_id,interaction_type,rating,timestamp,product_price,product_category'
), checked AS (
    SELECT *, CASE
        WHEN len(f) <> 7 THEN 'bad_field_count'
        WHEN NOT regexp_full_match(f[4], '[0-9]{1,9}(\.0)?') THEN 'bad_rating'
        WHEN f[5] IS DISTINCT FROM strftime(try_strptime(f[5], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            THEN 'bad_timestamp'
        WHEN NOT regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_price'
        ELSE 'ok' END AS status
    FROM split
)
SELECT line_id, drop_date, status, f[1] AS user_id, f[2] AS product_id, f[3] AS interaction_type,
       CAST(CAST(f[4] AS DOUBLE) AS INT) AS rating, CAST(f[5] || '+00' AS TIMESTAMPTZ) AS event_ts,
       CAST(f[6] AS DOUBLE) AS product_price, f[7] AS product_category
FROM (SELECT * REPLACE (CASE WHEN status = 'ok' THEN f END AS f) FROM checked)
"""

INTERACTIONS_AND_DROPS = f"""(
    SELECT * FROM interactions UNION ALL BY NAME SELECT * FROM ({INTERACTION_DROP_INGEST}) WHERE status = 'ok'
)"""

USER_ITEM_MATRIX_UPSERT = f"""
SELECT user_id, product_id, {_PAIR_METRICS}, max(drop_date) AS last_drop_date
FROM {INTERACTIONS_AND_DROPS} WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""
