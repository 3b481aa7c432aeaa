"""DuckDB SQL fragments shared by the reference SQL modules."""

CATALOG = "(SELECT DISTINCT * FROM products WHERE product_id IS NOT NULL)"
ACCOUNTS = "(SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL)"
ACTIVE_USERS = "(SELECT DISTINCT user_id FROM interactions WHERE user_id IS NOT NULL)"
COLD_START_USERS = f"({ACCOUNTS} EXCEPT {ACTIVE_USERS})"
COMPLETE_INTERACTIONS = (
    "(SELECT * FROM interactions WHERE user_id IS NOT NULL AND product_id IS NOT NULL)"
)

WEIGHT = """CAST(CASE interaction_type
    WHEN 'like' THEN 2 WHEN 'add_to_cart' THEN 3 WHEN 'review' THEN 4 WHEN 'purchase' THEN 5 ELSE 1
END AS DOUBLE)"""

TOP_BRANDS = f"""(
    SELECT brand FROM {CATALOG} WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 10
)"""
