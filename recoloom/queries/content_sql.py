"""DuckDB reference SQL for the :mod:`recoloom.queries.content` queries."""

from recoloom.queries.common_sql import (
    ACCOUNTS,
    ACTIVE_USERS,
    CATALOG,
    TOP_BRANDS,
    COLD_START_USERS,
    WEIGHT,
)
from recoloom.queries.features_sql import INTERACTIONS_AND_DROPS

PRODUCT_PRICE_RATING_BINS = f"""
SELECT product_id,
       CASE WHEN min(price) OVER () < max(price) OVER () THEN (price - avg(price) OVER ()) / stddev_pop(price) OVER ()
            WHEN price IS NOT NULL THEN 0 END AS price_zscore,
       CASE WHEN price IS NULL OR price <= 0 THEN NULL
            WHEN price <= quantile_cont(price, 0.25) OVER () THEN 'budget'
            WHEN price <= quantile_cont(price, 0.5) OVER () THEN 'mid_range'
            WHEN price <= quantile_cont(price, 0.75) OVER () THEN 'premium'
            ELSE 'luxury' END AS price_category,
       CASE WHEN rating <= 0 THEN NULL WHEN rating <= 3.5 THEN 'low_rating' WHEN rating <= 4 THEN 'good_rating'
            WHEN rating <= 4.5 THEN 'high_rating' WHEN rating <= 5 THEN 'excellent_rating' END AS rating_category
FROM {CATALOG}
"""

_TERMS = rf"""(
    WITH words AS (
        SELECT product_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
        FROM (
            SELECT product_id,
                   regexp_extract_all(lower(product_name || ' ' || description), '[\pL\pN_]{{2,}}') AS found
            FROM {CATALOG}
        )
    ), kept AS (
        SELECT product_id, word, lead(word) OVER (PARTITION BY product_id ORDER BY place) AS next_word
        FROM words ANTI JOIN stop_words USING (word)
    )
    SELECT product_id, word AS term FROM kept
    UNION ALL
    SELECT product_id, word || ' ' || next_word FROM kept WHERE next_word IS NOT NULL
)"""

TFIDF_VOCABULARY = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INT) AS term_index, term_count, doc_count,
       ln((1 + (SELECT count(*) FROM {CATALOG})) / (1 + doc_count)) + 1 AS idf
FROM (
    SELECT term, count(*) AS term_count, count(DISTINCT product_id) AS doc_count FROM {_TERMS}
    GROUP BY term HAVING doc_count >= 2 ORDER BY term_count DESC, term LIMIT 100
)
"""

TFIDF_PRODUCT_WEIGHTS = f"""
SELECT product_id, term, term_frequency, raw / sqrt(sum(raw * raw) OVER (PARTITION BY product_id)) AS weight
FROM (
    SELECT product_id, term, count(*) AS term_frequency, count(*) * any_value(idf) AS raw
    FROM {_TERMS} JOIN ({TFIDF_VOCABULARY}) USING (term) GROUP BY product_id, term
)
"""

CB_LITE_EXPORT_JOB = f"""
SELECT product_id, 'category' AS family, category AS feature, CAST(1 AS DOUBLE) AS feature_value
FROM {CATALOG} WHERE category IS NOT NULL
UNION ALL SELECT product_id, 'brand', brand, 1 FROM {CATALOG} WHERE brand IN {TOP_BRANDS}
UNION ALL SELECT product_id, 'price', 'normalized', coalesce(price_zscore, 0) FROM ({PRODUCT_PRICE_RATING_BINS})
UNION ALL SELECT product_id, 'rating', 'normalized', coalesce(rating / 5, 0) FROM {CATALOG}
"""

PRODUCT_FEATURE_VECTORS = f"""
WITH bins AS ({PRODUCT_PRICE_RATING_BINS})
{CB_LITE_EXPORT_JOB}
UNION ALL SELECT product_id, 'price', price_category, 1 FROM bins WHERE price_category IS NOT NULL
UNION ALL SELECT product_id, 'rating', rating_category, 1 FROM bins WHERE rating_category IS NOT NULL
UNION ALL SELECT product_id, 'text', term, weight FROM ({TFIDF_PRODUCT_WEIGHTS})
"""

FEATURE_BREAKDOWN = f"""
SELECT family, CASE WHEN family IN ('price', 'rating') THEN 5 ELSE count(DISTINCT feature) END AS n_features,
       count(DISTINCT product_id) AS n_products, count(product_id) AS n_values
FROM (SELECT unnest(['category', 'brand', 'price', 'rating', 'text']) AS family)
LEFT JOIN ({PRODUCT_FEATURE_VECTORS}) USING (family) GROUP BY family
"""

# Builds user profiles. The enclosing query must define the "history" and "vectors" CTEs.
_PROFILES = f"""
SELECT user_id, family, feature, sum(weighted) / total_weight AS feature_value, total_interactions, total_weight
FROM (
    SELECT user_id, family, feature, {WEIGHT} * feature_value AS weighted FROM history JOIN vectors USING (product_id)
    UNION ALL
    SELECT DISTINCT user_id, unnest(['price', 'rating']), 'normalized', 0 FROM history
)
JOIN (
    SELECT user_id, count(*) AS total_interactions, sum({WEIGHT}) AS total_weight FROM history GROUP BY user_id
) USING (user_id)
GROUP BY user_id, family, feature, total_interactions, total_weight
"""

USER_PREFERENCE_PROFILES = f"WITH history AS (FROM interactions), vectors AS ({PRODUCT_FEATURE_VECTORS}) {_PROFILES}"

USER_PROFILE_REFRESH = f"""
WITH history AS {INTERACTIONS_AND_DROPS}, vectors AS ({CB_LITE_EXPORT_JOB})
SELECT *, EXISTS (FROM history WHERE history.user_id = profiles.user_id AND line_id IS NOT NULL) AS refreshed
FROM ({_PROFILES}) profiles
"""

# Cosine similarity between the "asking" (query vectors) and "vectors" CTEs.
# Every vector has the normalized features, so the inner join drops no pairs.
_COSINES = """
SELECT asker, product_id, coalesce(sum(a.unit * b.unit), 0) AS score
FROM (
    SELECT *, feature_value / nullif(sqrt(sum(feature_value ** 2) OVER (PARTITION BY asker)), 0) AS unit
    FROM asking
) a
JOIN (
    SELECT *, feature_value / nullif(sqrt(sum(feature_value ** 2) OVER (PARTITION BY product_id)), 0) AS unit
    FROM vectors
) b USING (family, feature)
GROUP BY ALL
"""

_PROFILE_MATCHES = f"""(
    WITH asking AS (SELECT * RENAME (user_id AS asker) FROM ({USER_PREFERENCE_PROFILES})),
         vectors AS ({PRODUCT_FEATURE_VECTORS})
    SELECT asker AS user_id, product_id, score, true AS personalized FROM ({_COSINES})
    UNION ALL
    SELECT unnest((SELECT list(user_id) FROM {COLD_START_USERS})), product_id, rating / 5, false
    FROM {CATALOG} WHERE rating IS NOT NULL
)"""

CB_USER_RECOMMENDATIONS = f"""
SELECT user_id, rec_rank, product_id, score,
       CASE WHEN personalized THEN 'content_based_user_profile' ELSE 'cold_start_highest_rated' END AS reason,
       product_name, category, brand, price, rating
FROM (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id) AS INT) AS rec_rank
    FROM {_PROFILE_MATCHES} QUALIFY rec_rank <= 10
) JOIN {CATALOG} USING (product_id)
"""

CB_UNSEEN_RECOMMENDATIONS = f"""
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id) AS INT) AS rec_rank,
       product_id, score
FROM {_PROFILE_MATCHES} ANTI JOIN interactions USING (user_id, product_id)
WHERE personalized
QUALIFY rec_rank <= 10
"""

CATEGORY_RECOMMENDATIONS = f"""
SELECT user_id, category,
       CAST(row_number() OVER (PARTITION BY user_id, category ORDER BY round(score, 9) DESC, product_id) AS INT)
           AS rec_rank,
       product_id, score, personalized
FROM {_PROFILE_MATCHES} JOIN {CATALOG} USING (product_id) JOIN {ACCOUNTS} USING (user_id)
WHERE category IS NOT NULL
QUALIFY rec_rank <= 10
"""

COLD_START_RECOMMENDATIONS = f"""
SELECT unnest((SELECT list(user_id) FROM {COLD_START_USERS})) AS user_id, *
FROM (
    SELECT CAST(row_number() OVER (ORDER BY rating DESC, product_id) AS INT) AS rec_rank, product_id,
           rating AS cf_score, rating / 5 AS cb_score, product_name, category, brand, price
    FROM {CATALOG} WHERE rating IS NOT NULL QUALIFY rec_rank <= 10
)
"""

CB_EVALUATION = f"""
SELECT (SELECT count(*) FROM {ACTIVE_USERS}) AS users_evaluated, count(*) AS recommendations,
       avg(score) AS avg_similarity_score,
       count(DISTINCT category) / nullif((SELECT count(DISTINCT category) FROM {CATALOG}), 0) AS category_diversity,
       count(DISTINCT product_id) / nullif((SELECT count(*) FROM {CATALOG}), 0) AS catalog_coverage,
       (SELECT count(rating) > 0 FROM {CATALOG}) AS cold_start_handling
FROM ({CB_USER_RECOMMENDATIONS}) WHERE reason = 'content_based_user_profile'
"""

CB_TRAINING_JOB = f"""
WITH sizes AS (
    SELECT count(*) AS n_products, CAST(count(DISTINCT category) AS INT) AS category_features,
           CAST(least(count(DISTINCT brand), 10) AS INT) AS brand_features, 5 AS price_features, 5 AS rating_features,
           (SELECT CAST(count(*) AS INT) FROM ({TFIDF_VOCABULARY})) AS text_features
    FROM {CATALOG}
)
SELECT n_products, users_evaluated AS n_users_with_profiles,
       (SELECT count(user_id) FROM interactions) / nullif(users_evaluated, 0) AS avg_interactions_per_user,
       category_features + brand_features + price_features + rating_features + text_features AS n_features,
       sizes.* EXCLUDE (n_products), avg_similarity_score, category_diversity
FROM sizes POSITIONAL JOIN ({CB_EVALUATION})
"""

SIMILAR_PRODUCTS = f"""
WITH vectors AS ({PRODUCT_FEATURE_VECTORS}), asking AS (SELECT * RENAME (product_id AS asker) FROM vectors)
SELECT asker AS product_id,
       CAST(row_number() OVER (PARTITION BY asker ORDER BY round(score, 9) DESC, c.product_id) AS INT) AS sim_rank,
       c.product_id AS similar_product_id, score, product_name, category, brand, price, rating
FROM ({_COSINES}) JOIN {CATALOG} c USING (product_id)
WHERE asker <> c.product_id
QUALIFY sim_rank <= 10
"""

SAME_CATEGORY_PRODUCTS = f"""
WITH vectors AS ({CB_LITE_EXPORT_JOB}), asking AS (SELECT * RENAME (product_id AS asker) FROM vectors)
SELECT asker AS product_id, CAST(row_number() OVER (PARTITION BY asker ORDER BY c.product_id) AS INT) AS sim_rank,
       c.product_id AS similar_product_id, round(score, 9) AS score, c.category, c.product_name, c.brand, c.price
FROM ({_COSINES}) JOIN {CATALOG} c USING (product_id)
JOIN {CATALOG} own ON own.product_id = asker AND own.category = c.category
WHERE asker <> c.product_id
QUALIFY sim_rank <= 5
"""
