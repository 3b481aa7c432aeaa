"""DuckDB SQL equivalents of the :mod:`recoloom.queries.quality` queries."""

from recoloom.queries.common_sql import CATALOG, COMPLETE_INTERACTIONS

RAW_CSV_LOAD_JOB = """
WITH cells AS (
    SELECT 'products' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'users', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'interactions', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM interactions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT c.table_name, c.column_name,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN data_type = 'VARCHAR' THEN CAST(coalesce(sum(length(cell)), 0) AS BIGINT) END AS total_chars
FROM information_schema.columns c LEFT JOIN cells USING (table_name, column_name)
WHERE c.table_name IN ('products', 'users', 'interactions')
GROUP BY c.table_name, c.column_name, data_type
"""

DATA_QUALITY_REPORT = """
WITH checks (check_name, total_rows, bad_rows) AS (
    SELECT 'products_null_keys', count(*),
           count(*) FILTER (product_id IS NULL OR product_name IS NULL OR category IS NULL) FROM products
    UNION ALL
    SELECT 'users_null_id', count(*), count(*) FILTER (user_id IS NULL) FROM users
    UNION ALL
    SELECT 'interactions_null_ids', count(*), count(*) FILTER (user_id IS NULL OR product_id IS NULL) FROM interactions
    UNION ALL
    SELECT 'interactions_unknown_user', (SELECT count(*) FROM interactions), count(*)
    FROM interactions ANTI JOIN users USING (user_id)
    UNION ALL
    SELECT 'interactions_unknown_product', (SELECT count(*) FROM interactions), count(*)
    FROM interactions ANTI JOIN products USING (product_id)
)
SELECT *, bad_rows = 0 AS passed, max(bad_rows) OVER () = 0 AS all_passed FROM checks
"""

ORPHAN_IDS = """
SELECT entity, entity_id, count(*) AS interaction_count, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM (
    SELECT 'user' AS entity, user_id AS entity_id, event_ts FROM interactions ANTI JOIN users USING (user_id)
    UNION ALL
    SELECT 'product', product_id, event_ts FROM interactions ANTI JOIN products USING (product_id)
)
WHERE entity_id IS NOT NULL
GROUP BY ALL
"""

MATRIX_SPARSITY = f"""
WITH sizes (matrix_kind, n_users, n_items, n_pairs) AS (
    SELECT 'implicit', count(DISTINCT user_id), count(DISTINCT product_id), count(DISTINCT (user_id, product_id))
    FROM {COMPLETE_INTERACTIONS}
    UNION ALL
    SELECT 'rated', count(DISTINCT user_id), count(DISTINCT product_id), count(DISTINCT (user_id, product_id))
    FROM {COMPLETE_INTERACTIONS} WHERE rating IS NOT NULL
)
SELECT *, n_pairs / nullif(n_users * n_items, 0) AS density, 1 - density AS sparsity FROM sizes
"""

DATASET_PROFILE_JOB = f"""
SELECT (SELECT count(*) FROM products) AS product_rows,
       (SELECT count(*) FROM users) AS user_rows,
       (SELECT count(*) FROM interactions) AS interaction_rows,
       (SELECT count(DISTINCT product_id) FROM products) AS unique_products,
       (SELECT count(DISTINCT user_id) FROM users) AS unique_users,
       (SELECT count(DISTINCT category) FROM products) AS categories,
       (SELECT count(DISTINCT brand) FROM products) AS brands,
       (SELECT count(DISTINCT user_id) FROM interactions) AS active_users,
       (SELECT count(DISTINCT product_id) FROM interactions) AS active_products,
       (SELECT min(event_ts) FROM interactions) AS first_ts,
       (SELECT max(event_ts) FROM interactions) AS last_ts,
       (SELECT count(*) FROM products WHERE COLUMNS(*) IS NOT NULL) = (SELECT count(*) FROM products)
           AS products_complete,
       (SELECT count(*) FROM users WHERE COLUMNS(*) IS NOT NULL) = (SELECT count(*) FROM users) AS users_complete,
       (SELECT min(price) FROM products) AS min_price,
       (SELECT max(price) FROM products) AS max_price,
       (SELECT min(rating) FROM products) AS min_rating,
       (SELECT max(rating) FROM products) AS max_rating,
       (SELECT min(age) FROM users) AS min_age,
       (SELECT max(age) FROM users) AS max_age,
       (SELECT avg(age) FROM users) AS avg_age,
       (SELECT CAST(sum(total_purchases) AS BIGINT) FROM users) AS total_purchases,
       (SELECT sparsity FROM ({MATRIX_SPARSITY}) WHERE matrix_kind = 'rated') AS rating_sparsity
"""

NUMERIC_COLUMN_PROFILE = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS value_count,
           count(*) - count(x) AS null_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT CAST({column} AS DOUBLE) AS x FROM {table})
    """
    for table, columns in (
        ("products", ("price", "rating", "num_reviews")),
        ("users", ("age", "avg_purchase_value", "total_purchases")),
        ("interactions", ("rating", "product_price")),
    )
    for column in columns
)

VALUE_DISTRIBUTIONS = """
WITH cells (column_name, column_value) AS (
    SELECT 'interaction_type', interaction_type FROM interactions
    UNION ALL SELECT 'category', category FROM products
    UNION ALL SELECT 'brand', brand FROM products
    UNION ALL SELECT 'gender', gender FROM users
    UNION ALL SELECT 'spending_power', spending_power FROM users
), counts AS (
    SELECT column_name, column_value, count(*) AS row_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS percentage
    FROM cells GROUP BY column_name, column_value
)
SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, column_value) AS INT) AS value_rank
FROM counts WHERE column_value IS NOT NULL
"""

CATEGORY_FIRST_PRODUCTS = f"""
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY product_id) AS INT) AS place,
       product_id, product_name, price, rating
FROM {CATALOG} WHERE category IS NOT NULL
QUALIFY place <= 2
"""
